"""The distributed manifest against a tree that is built and changed in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ludex.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree int"


def joined(parts):
    return sha256("".join(parts).encode()).hexdigest()


def digest(row):
    return joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def climb(nodes, at=0):
    """The root of some nodes, and the siblings of one of them on its way up."""
    siblings = []
    while len(nodes) > 1:
        first = at // 8 * 8
        siblings += nodes[first:at] + nodes[at + 1 : first + 8]
        nodes = [joined(nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
        at //= 8
    return nodes[0], siblings


def direct(rows, change):
    """All results, with the tree built anew for every changed text."""
    langs = sorted({row[2] for row in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted((row for row in rows if row[2] == lang), key=lambda row: (row[0] is not None, row[0], digest(row))) for lang in langs}
    leaves = {lang: [digest(row) for row in tree] for lang, tree in trees.items()}
    out = []
    for number, lang in enumerate(langs):
        for at, row in enumerate(trees[lang]):
            subroots = [climb(leaves[x])[0] for x in langs]
            root, upper = climb(subroots, number)
            lower = climb(leaves[lang], at)[1]
            now = [*leaves[lang][:at], digest([*row[:4], change(row[4])]), *leaves[lang][at + 1 :]]
            folded = climb([*subroots[:number], climb(now)[0], *subroots[number + 1 :]])[0]
            out.append((row[0], leaves[lang][at], subroots[number], root, joined(lower + upper), folded, folded == root))
    return out


def table(sizes):
    """Documents of several languages, with odd texts, nulls, and column names that the operator uses itself."""
    texts = ["Some Text", None, "", "é\U0001f600 Ü", "x" * 3000, "small"]
    rows = [(7 * i % 1009, None if i % 5 else "web", lang, i, texts[i % 6], "clash", 3) for lang, size in sizes.items() for i in range(size)]
    return rows


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"en": 600, "fr": 70, "de": 1, "": 2, "é": 8}, {str(k): 1 for k in range(70)}])
def test_manifest_equals_the_direct_tree(spark, sizes):
    rows = table(sizes)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.verify(frame, F.when(F.col("n_chars") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    changed = {digest(row) for row in rows if row[3] % 3 == 0}
    wanted = direct(rows, lambda text: text)
    folded = direct(rows, lambda text: text and text.upper())
    wanted = [b if a[1] in changed else a for a, b in zip(wanted, folded)]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_repeated_rows_ids_and_no_rows(spark):
    rows = table({"en": 20})
    rows = rows + rows[:7] + [(None, *row[1:]) for row in rows[:3]] + [(5, "web", "en", 1, "other", "", 1), (5, "web", "en", 1, "again", "", 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = manifest.verify(frame).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, direct_with_null_ids(rows)))
    assert all(row.verified for row in found)
    assert manifest.verify(frame.limit(0)).collect() == []


def direct_with_null_ids(rows):
    small = [(-1 if row[0] is None else row[0], *row) for row in rows]
    order = sorted(small, key=lambda row: (row[0], digest(row[1:])))
    leaves = [digest(row[1:]) for row in order]
    root = climb(leaves)[0]
    return [(row[1], leaf, root, root, joined(climb(leaves, at)[1]), root, True) for at, (row, leaf) in enumerate(zip(order, leaves))]
