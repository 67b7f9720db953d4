"""Document fingerprints by consistent weighted sampling, in DataFrame functions alone.

A text is a set of words weighted by how often they occur.  For each sample, a
word draws two gamma values and a uniform one from its hash, and the word whose
weight gives the smallest score wins.  Two texts agree in a sample with a
probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.plans import cut_lineage

SAMPLES = 32
#: Samples whose scores are computed in one pass over the words, few enough for compiled code to stay small.
AT_ONCE = 8
#: Gamma values come from a table of so many draws, as a power of two.
DRAWS = 14
#: Hexadecimal digits of a sample in a fingerprint.
DIGITS = 4
#: Rows in a block of neighbouring documents, on average, and the most blocks, of which the driver plans with the borders.
BLOCK = 64
BLOCKS = 1 << 15
#: Rows and bytes of text in a task, on average.  A task holds each different word of its texts and of their edited copies.
TASK_ROWS = 5000
TASK_BYTES = 4 << 20


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the ``fingerprint`` of each row's ``text``, which must not be null.

    ``keys`` must name a row and, for a plan without further shuffles, begin
    with the columns by which ``texts`` is partitioned.  Words are separated by
    blanks and line ends.  An empty text is one empty word, so it has a
    fingerprint like any other.  Equal texts have equal fingerprints.
    """
    spark = texts.sparkSession
    raw, logs = _draws(spark, 1, lambda x: x), _draws(spark, 3, F.ln)
    words = texts.select(*keys, F.explode(F.split(F.translate("text", "\n\r\t", "   "), " ")).alias("_word"))
    words = words.groupBy(*keys, F.xxhash64("_word").alias("_word")).agg(F.ln(F.count("*")).alias("_weight"))
    words = words.select("*", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // AT_ONCE - 1))).alias("_pass"))
    scores = [F.min(_score(F.xxhash64("_word", "_pass", F.lit(k)), F.col("_weight"), raw, logs)) for k in range(AT_ONCE)]
    rows = words.groupBy(*keys, "_pass").agg(*[score.alias(f"_s{k}") for k, score in enumerate(scores)])
    digits = [F.right(F.lpad(F.hex(F.xxhash64(f"_s{k}")), 16, "0"), F.lit(DIGITS)) for k in range(AT_ONCE)]
    parts = F.array_sort(F.collect_list(F.struct("_pass", F.concat(*digits).alias("part"))))
    return rows.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda x: x["part"]), "").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of samples in which two fingerprints agree; null if one is null."""
    same = [F.when(F.substring(a, at, DIGITS) == F.substring(b, at, DIGITS), 1).otherwise(0) for at in range(1, SAMPLES * DIGITS, DIGITS)]
    return F.when(a.isNotNull() & b.isNotNull(), sum(same[1:], same[0]) / F.lit(float(SAMPLES)))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited copies, to see how a fingerprint reacts to an edit.

    The edited copy of a text has the last half of its characters replaced by
    the first as many, or all, of the next document in descending order of
    ``doc_id``; the first document follows the last.  Null texts count as empty,
    and rows without an id, which have no place in that order, are left out.
    Different texts with the same id are neighbours, in an order set by a hash.
    Rows that repeat both id and text count as one and give repeated results.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    follows = _with_next(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    kept = F.left("text", F.col("n_chars") - half)
    follows = follows.withColumn("n_chars", F.char_length("text")).withColumn("edited", F.concat(kept, F.left("next_text", half)))
    both = follows.select("block", "row", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    prints = fingerprints(both, ["block", "row", "version"]).groupBy("block", "row")
    prints = prints.agg(*[F.max(F.when(F.col("version") == v, F.col("fingerprint"))).alias(name) for v, name in enumerate(("fingerprint", "edited_fingerprint"))])
    facts = follows.select("block", "row", "next_block", "next_row", "doc_id", "copies", F.col("n_chars").cast("long"), F.sha2("edited", 256).alias("edited_sha256"))
    found = cut_lineage(facts.join(prints, ["block", "row"]))
    after = found.select(F.col("block").alias("next_block"), F.col("row").alias("next_row"), F.col("fingerprint").alias("next_fingerprint"))
    found = found.join(after, ["next_block", "next_row"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def _uniform(bits: Column, size: int) -> Column:
    """The lowest bits of a hash as a number between 0 and 1."""
    return (bits.bitwiseAND(F.lit((1 << size) - 1)) + F.lit(0.5)) * F.lit(2.0**-size)


def _draws(spark: SparkSession, seed: int, shape) -> Column:
    """Draws from the gamma distribution of shape 2, made from hashes, as one array."""
    pair = [_uniform(F.xxhash64("id", F.lit(seed + k)), 50) for k in range(2)]
    drawn = spark.range(1 << DRAWS).select(F.struct("id", shape(-F.ln(pair[0] * pair[1])).alias("draw")).alias("row"))
    return drawn.agg(F.transform(F.array_sort(F.collect_list("row")), lambda x: x["draw"])).scalar()


def _score(hashed: Column, weight: Column, raw: Column, logs: Column) -> Column:
    """Logarithm of a word's sampling score, from the logarithm of its weight."""
    table = F.lit((1 << DRAWS) - 1)
    step = F.get(raw, hashed.bitwiseAND(table).cast("int"))
    height = F.get(logs, F.shiftrightunsigned(hashed, DRAWS).bitwiseAND(table).cast("int"))
    shift = F.shiftrightunsigned(hashed, 2 * DRAWS) * F.lit(2.0 ** (2 * DRAWS - 64))
    return height - step * (F.floor(weight / step + shift) - shift + 1)


def _with_next(texts: DataFrame) -> DataFrame:
    """Number the distinct rows by ``block`` and ``row``, with their ``copies``, and add the row before each as the next.

    Texts are shuffled once, into blocks of neighbouring ids.  A block begins at
    each row that a hash picks, so its size does not depend on
    how the ids are spread.  Only the last text of a block travels again, to the
    first of the block after it.
    """
    rows = texts.count()
    size = max(BLOCK, rows // BLOCKS)
    texts = texts.withColumn("mark", F.xxhash64("text"))
    key = F.struct("doc_id", "mark")
    picked = F.when(F.pmod(F.xxhash64("doc_id", "mark"), F.lit(size)) == 0, key)
    # The smallest row begins the first block in any case.
    begins = F.array_except(F.array_sort(F.collect_set(picked)), F.array(F.min(key)))
    begins = cut_lineage(texts.agg(begins.alias("begins"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")))
    last, total = begins.select(F.size("begins"), "bytes").first()
    # A row's block is the number of borders up to it, found by halving the steps.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(last, 1).bit_length()))])
    texts = texts.withColumn("begins", begins.select("begins").scalar())
    block = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get("begins", at + step - 1) <= key, step).otherwise(0))
    # A column that is never null needs no filter under the shuffle, which both uses below can then share.
    texts = texts.withColumn("block", F.coalesce(block, F.lit(0))).drop("begins")
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // TASK_ROWS, total // TASK_BYTES)
    same = Window.partitionBy("block", "doc_id", "mark")
    texts = texts.repartition(parts, "block").withColumn("copies", F.count("*").over(same))
    texts = texts.withColumn("copy", F.row_number().over(same.orderBy("mark"))).where("copy = 1")
    order = Window.partitionBy("block").orderBy("doc_id", "mark")
    near = texts.select("block", "doc_id", "copies", "text", F.row_number().over(order).alias("row"), F.lag("text").over(order).alias("before_text"), F.lead("doc_id").over(order).alias("after_id"))
    follower = F.when(F.col("block") == last, 0).otherwise(F.col("block") + 1)
    ends = near.where("after_id is null").select(follower.alias("to_block"), F.col("block").alias("end_block"), F.col("row").alias("end_row"), F.col("text").alias("end_text"))
    joined = near.join(ends, (F.col("block") == F.col("to_block")) & (F.col("row") == 1), "left")
    return joined.select(
        "block", "row", "doc_id", "copies", "text",
        F.coalesce("end_block", "block").alias("next_block"),
        F.coalesce("end_row", F.col("row") - 1).alias("next_row"),
        F.coalesce("before_text", "end_text").alias("next_text"),
    )
