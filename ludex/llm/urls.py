"""URL filter: fixed rules first, a pair of character language models for the rest.

URLs that a rule judges train two variable-order Markov models, one of accepted
and one of rejected URLs.  A character's probability after the characters
before it mixes what all shorter contexts say, so contexts that were never seen
cost nothing.  The mean difference of the two log-likelihoods per character,
held against a limit calibrated on URLs that were kept out of the counts,
decides where no rule fits.

All counts are tables and all look-ups joins, so the models grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.plans import cut_lineage

ORDER = 5
#: Weight of the shorter context in a mixed probability, as a number of characters seen.
PRIOR = 2.0
ALPHABET = 256.0

Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(_part(url, 1), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return _part(url, 2)


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``.

    ``rules`` are triples of a verdict (``allow`` or ``block``), a host and the
    start of a path.  A rule fits its host and all its subdomains.  Of the rules
    that fit, the longest decides, and URLs without one are left to the models.
    Without any accepted or any rejected URL to learn from, these are allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where the models
    decided), ``verdict`` and ``score``: the mean log-likelihood difference of
    the URL per character, over 0 where it looks accepted.  A null URL is judged
    like an empty one.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    distinct = pages.groupBy("url").agg(F.lit(1).alias("one")).select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ordered = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    fits = [(_fits(host, path), verdict, host + path) for verdict, host, path in ordered]
    chosen = F.coalesce(*[F.when(fit, F.struct(F.lit(name).alias("rule"), F.lit(verdict).alias("verdict"))) for fit, verdict, name in fits], F.lit(None))
    judged = distinct.withColumn("chosen", chosen).select("url", "host", "path", "chosen.rule", F.col("chosen.verdict").alias("known"))
    scored = cut_lineage(judged.join(_differences(judged), "url"))
    limit = _limit(scored)
    guess = F.when(F.col("score") >= F.lit(limit), "allow").otherwise("block") if limit is not None else F.lit("allow")
    scored = scored.select("url", "host", "path", "rule", F.coalesce("known", guess).alias("verdict"), (F.col("score") - F.lit(limit or 0.0)).alias("score"))
    return pages.join(scored, "url").select("page_id", "host", "path", "rule", "verdict", "score")


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def _fits(host: str, path: str) -> Column:
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)


def _held_out() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(5)) == 0


def _grams(urls: DataFrame) -> DataFrame:
    """Each character of each URL with the characters before it; blanks stand before the start, a line end after the end."""
    padded = F.concat(F.lit(" " * (ORDER - 1)), F.col("url"), F.lit("\n"))
    places = F.sequence(F.lit(1), F.char_length("url") + 1)
    return urls.withColumn("place", F.explode(places)).withColumn("gram", padded.substr(F.col("place"), F.lit(ORDER))).drop("place")


def _differences(judged: DataFrame) -> DataFrame:
    """``url`` and ``score``, the mean over its characters of log p(accepted) - log p(rejected)."""
    grams = _grams(judged.select("url", "known"))
    learned = {name: F.sum(F.when((F.col("known") == name) & ~_held_out(), 1.0).otherwise(0.0)).alias(name) for name in ("allow", "block")}
    levels = [cut_lineage(grams.groupBy("gram").agg(*learned.values()))]
    for size in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(F.right("gram", F.lit(size)).alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
    mixed = None
    for size, level in enumerate(reversed(levels), 1):
        before = F.substring("gram", 1, size - 1)
        seen = level.groupBy(before.alias("before")).agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"))
        level = level.withColumn("before", before).join(seen, "before")
        if mixed is None:
            level = level.withColumns({"p_allow": F.lit(1 / ALPHABET), "p_block": F.lit(1 / ALPHABET)})
        else:
            level = level.withColumn("shorter", F.right("gram", F.lit(size - 1))).join(mixed, "shorter")
        chance = {name: (F.col(name) + PRIOR * F.col(f"p_{name}")) / (F.col(f"all_{name}") + PRIOR) for name in ("allow", "block")}
        mixed = level.select(F.col("gram").alias("shorter"), *[p.alias(f"p_{name}") for name, p in chance.items()])
    ratio = mixed.select(F.col("shorter").alias("gram"), (F.ln("p_allow") - F.ln("p_block")).alias("ratio"))
    return grams.select("url", "gram").join(ratio, "gram").groupBy("url").agg(F.avg("ratio").alias("score"))


def _limit(scored: DataFrame) -> float | None:
    """The score between held-out accepted and rejected URLs, nearer to the class that varies less.

    Without held-out URLs of both classes, the others take their place; null if a class has none at all.
    """
    stats = scored.where("known is not null").groupBy("known", _held_out().alias("out")).agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread"))
    found = {(row["known"], row["out"]): (row["mean"], row["spread"] + 1e-9) for row in stats.collect()}  # four rows at most
    sides = [found.get((name, True)) or found.get((name, False)) for name in ("allow", "block")]
    if None in sides:
        return None
    (accepted, a), (rejected, r) = sides
    return (accepted * r + rejected * a) / (a + r)
