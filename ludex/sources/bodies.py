"""Landed JSON bodies: validation, record extraction and field profiles.

A body is one fetched response: normally a JSON array of game objects stored
in one cell.  Only the split of that array into element texts
(one ``from_json`` into variants) has to run in the task that reads the
body.  The element texts are then shuffled once by (snapshot, position), so
the per-element work (key lists, id checks, typed parsing) is spread over
all tasks however few and large the bodies are.

The checks that decide whether a body can be loaded are per-snapshot
aggregates over its elements (``bool_or`` of per-element flags), combined
on the map side, so a snapshot reaches the final aggregate as one row per
task.  The result, one row per snapshot, is joined back to the element rows
as a broadcast whose size is the number of landed snapshots, counted from the
id column alone before the join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.plans import join_bounded, stored
from ludex.schema import OPTIONAL_FIELDS, RECORD_FIELDS

# Rejection reasons, checked in this order.
NOT_JSON_ARRAY = "not_json_array"
EMPTY_ARRAY = "empty_array"
MISSING_FIELD = "missing_field"
BAD_ID = "bad_id"

TEXT_SCHEMA = "struct<" + ", ".join(f"`{f}`: string" for f in RECORD_FIELDS) + ">"
ID_SCHEMA = "struct<id: bigint>"

WRAPPED_SCHEMA = "struct<b: array<variant>, end: boolean>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

META = ("snapshot_id", "source_id", "fetched_at", "landed_at")


def distinct_bodies(bodies: DataFrame) -> DataFrame:
    """One row per snapshot: repeated landings of a snapshot are identical
    copies, so any one of them stands for the snapshot."""
    return bodies.dropDuplicates(["snapshot_id"])


def _id_is_bad(e: Column) -> Column:
    """The element's id is present but not a JSON integer (text, fraction)."""
    text = F.from_json(e, "struct<id: string>").getField("id")
    number = F.from_json(e, ID_SCHEMA).getField("id")
    return text.isNotNull() & number.isNull()


@dataclass
class Landed:
    """Landed bodies split into elements, with one verdict per snapshot."""

    elements: DataFrame  # snapshot_id, pos, e, keys
    snapshots: DataFrame  # META, n_elements, reason (null when loadable)
    count: int  # number of distinct landed snapshots, the size of ``snapshots``


def whole_array(text: Column) -> Column:
    """The values of a text that is one JSON array and nothing else; null for any other text.

    The parser ignores whatever follows a complete value.  So the text is read
    with something after it, once in an object and once in an array.  Text that
    ends its value early can't fit into both.
    """
    wrapped = F.from_json(F.concat(F.lit('{"b":'), text, F.lit(',"end":true}')), WRAPPED_SCHEMA, STRICT)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",true]"))) == 2
    return F.when(wrapped["end"] & alone, wrapped["b"])


def object_text(value: str) -> Column:
    """The JSON text of a column of values where they are objects, else null."""
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), F.to_json(value))


def split_elements(bodies: DataFrame) -> DataFrame:
    """One row per element of each landed snapshot, spread over tasks.

    A body that is not a JSON array becomes one null element, which the
    checks see as a non-object; an empty array keeps one row with null
    ``pos`` so that its snapshot is still judged.  The element texts are
    shuffled once with nothing but the snapshot id beside them; every branch
    that reads them (checks, records) uses the same columns without a filter
    below the shuffle, so the plan computes the split once and reuses the
    shuffle.
    """
    split = bodies.select("snapshot_id", whole_array(F.col("body")).alias("a"))
    as_array = F.coalesce(F.col("a"), F.array(F.lit(None).cast("variant")))
    values = split.select("snapshot_id", F.posexplode_outer(as_array).alias("pos", "v"))
    rows = values.select("snapshot_id", "pos", object_text("v").alias("e"))
    # Repeated landings of a snapshot are identical copies, so they give
    # identical element rows.  The shuffle by (snapshot, pos) brings those
    # together, and dropping them there needs no shuffle of its own; the body
    # texts themselves are never shuffled.
    spread = rows.repartition("snapshot_id", "pos").dropDuplicates(["snapshot_id", "pos"])
    return spread.withColumn("keys", F.json_object_keys("e"))


def snapshot_verdicts(bodies: DataFrame, elements: DataFrame, count: int) -> DataFrame:
    """Per snapshot: element count and the first reason its body cannot be
    loaded, or null.

    A body is not a JSON array of objects when it does not parse as an array
    or holds a non-object element; then come an empty array, a field absent
    from every element, and an id that is not a JSON integer.  The element
    count is null for a body that is not an array of objects.  The
    snapshot's fetch and landing columns come from a scan of those columns
    alone, which never reads the body text.
    """
    is_element = F.col("pos").isNotNull()
    flags = [
        F.count("pos").alias("n"),
        F.bool_or(is_element & F.col("keys").isNull()).alias("non_object"),
        F.bool_or(is_element & _id_is_bad(F.col("e"))).alias("bad_id"),
    ] + [
        F.bool_or(F.coalesce(F.array_contains("keys", f), F.lit(False))).alias(f"has_{f}")
        for f in RECORD_FIELDS
    ]
    per_snapshot = join_bounded(
        distinct_bodies(bodies.select(*META)),
        elements.groupBy("snapshot_id").agg(*flags),
        "snapshot_id",
        count,
    )
    missing = F.lit(False)
    for f in RECORD_FIELDS:
        missing = missing | ~F.col(f"has_{f}")
    reason = (
        F.when(F.col("non_object"), F.lit(NOT_JSON_ARRAY))
        .when(F.col("n") == 0, F.lit(EMPTY_ARRAY))
        .when(missing, F.lit(MISSING_FIELD))
        .when(F.col("bad_id"), F.lit(BAD_ID))
    )
    n_elements = F.when(~F.col("non_object"), F.col("n").cast("int"))
    return per_snapshot.select(*META, n_elements.alias("n_elements"), reason.alias("reason"))


def assess_bodies(
    bodies: DataFrame, materialize: bool = False, split: Callable[[DataFrame], DataFrame] = split_elements
) -> Landed:
    """Split landed bodies into elements and judge every snapshot.

    ``split`` finds the elements; ``parts.split_in_parts`` spreads one very large body over tasks.

    With ``materialize`` the element rows and the verdicts are written once to the
    shared checkpoint folder, for jobs that read them in many Spark jobs (the daily
    ingest): each later job reads the partitioned rows instead of splitting
    the bodies again, and a lost executor never forces a re-split.
    """
    # The verdicts hold one row per snapshot; counting the snapshot ids reads
    # only that column and bounds the broadcast of the verdicts.
    count = bodies.select("snapshot_id").distinct().count()
    elements = split(bodies)
    if materialize:
        elements = stored(elements, "elements")
    verdicts = snapshot_verdicts(bodies, elements, count)
    return Landed(elements, stored(verdicts, "verdicts") if materialize else verdicts, count)


def rejected_bodies(landed: Landed) -> DataFrame:
    return landed.snapshots.where(F.col("reason").isNotNull()).select("snapshot_id", "reason")


def _elements_of(landed: Landed, verdict: Column) -> DataFrame:
    """Element rows of the snapshots whose verdict satisfies ``verdict``,
    with the snapshot's columns and element count.  Only rejected snapshots
    have rows with null ``pos``, so the element rows need no filter of their
    own."""
    chosen = landed.snapshots.where(verdict).select(*META, "n_elements")
    return join_bounded(landed.elements, chosen, "snapshot_id", landed.count)


def _json_type(value: Column) -> Column:
    """The JSON type of a variant; null for JSON null."""
    found = F.schema_of_variant(value)
    kind = F.when(found.startswith("ARRAY"), "array").when(found.startswith("OBJECT"), "object")
    return kind.when(found == "BOOLEAN", "boolean").when(found == "STRING", "string").when(found != "VOID", "number")


def _optional_fields() -> list[Column]:
    """Fields that a record may carry besides the required ones; a value of another JSON type gives null."""
    values = F.from_json("e", "struct<" + ", ".join(f"`{name}`: variant" for name in OPTIONAL_FIELDS) + ">")
    return [
        F.when(_json_type(values[name]) == ("number" if kind == "double" else kind), F.variant_get(values[name], "$", kind)).alias(name)
        for name, kind in OPTIONAL_FIELDS.items()
    ]


def body_records(landed: Landed, optional: bool = False) -> DataFrame:
    """One typed row per element of each accepted body, pos = element index.

    Text fields keep strings exactly; a JSON number in a text field gives its
    literal text; an absent field or JSON null gives null.  ``optional`` adds
    the fields of ``OPTIONAL_FIELDS``.
    """
    rows = _elements_of(landed, F.col("reason").isNull())
    parsed = rows.select(
        "snapshot_id",
        F.col("pos").cast("long").alias("pos"),
        F.from_json("e", ID_SCHEMA).getField("id").alias("id"),
        F.from_json("e", TEXT_SCHEMA).alias("t"),
        "source_id",
        "fetched_at",
        "landed_at",
        *(_optional_fields() if optional else ()),
    )
    return parsed.select(
        "snapshot_id",
        "pos",
        "id",
        *[F.col("t").getField(f).alias(f) for f in RECORD_FIELDS[1:]],
        "source_id",
        "fetched_at",
        "landed_at",
        *(OPTIONAL_FIELDS if optional else ()),
    )


def field_presence(landed: Landed) -> DataFrame:
    """Per body that is an array of objects and per field name occurring in
    it: elements carrying the field (JSON null counts) and all elements."""
    arrays = F.col("reason").isNull() | (F.col("reason") != F.lit(NOT_JSON_ARRAY))
    rows = _elements_of(landed, arrays).where(F.col("pos").isNotNull())
    per_field = rows.select(
        "snapshot_id",
        F.col("n_elements").cast("long").alias("records"),
        F.explode(F.array_distinct("keys")).alias("field"),
    )
    return per_field.groupBy("snapshot_id", "field", "records").agg(
        F.count(F.lit(1)).alias("present")
    ).select("snapshot_id", "field", "present", "records")


def field_types(landed: Landed) -> DataFrame:
    """Per body that is an array of objects and per top-level field: the sorted
    JSON types of its values.  JSON null is no type."""
    arrays = F.col("reason").isNull() | (F.col("reason") != F.lit(NOT_JSON_ARRAY))
    rows = _elements_of(landed, arrays).select("snapshot_id", "source_id", F.from_json("e", "map<string, variant>").alias("fields"))
    values = rows.select("snapshot_id", "source_id", F.explode("fields").alias("field", "value"))
    types = F.array_sort(F.collect_set(_json_type(F.col("value"))))
    return values.groupBy("snapshot_id", "source_id", "field").agg(types.alias("types")).where(F.size("types") > 0)


def field_type_changes(landed: Landed) -> DataFrame:
    """Fields whose JSON types differ from those in the feed's snapshot before,
    among the snapshots in which the field has a type."""
    before = Window.partitionBy("source_id", "field").orderBy("snapshot_id")  # one row per snapshot
    types = field_types(landed).withColumn("types", F.array_join("types", ","))
    compared = types.select(
        "snapshot_id",
        "field",
        "source_id",
        "types",
        F.lag("snapshot_id").over(before).alias("previous_snapshot_id"),
        F.lag("types").over(before).alias("previous_types"),
    )
    return compared.where(F.col("types") != F.col("previous_types"))
