"""Classifiers on held-out texts, URL verdicts, license notices and chat repair. Insults and spam are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np

from ludex.llm import chat, licenses, quality, toxicity, urls
from tests.llm.rows import ODD, documents, sentence


def labelled(spark, mark):
    """Texts of which every third is marked, and their labels."""
    texts = [mark(sentence(s, 30 + s % 90), s) if s % 3 == 0 else sentence(s, 30 + s % 90) for s in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, mark int")
    return documents(spark, texts), labels


def insult(text, seed):
    words = text.split()
    for at in range(seed % 7, len(words), 12):
        words[at] = random.Random(seed + at).choice(["grumpfwit", "grumpfhead", "zonkface"])
    return " ".join(words)


def test_toxicity_on_held_out_texts(spark):
    texts, labels = labelled(spark, insult)
    weights = toxicity.fit(texts, labels, "mark")
    rows = texts.select("doc_id", toxicity.toxicity_score(weights, texts["text"]).alias("found")).where("doc_id >= 200").collect()
    assert np.mean([(r.found >= 0.5) == (r.doc_id % 3 == 0) for r in rows]) > 0.95
    odd = documents(spark, ODD)
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity_score(weights, odd["text"])).collect())


def test_quality_on_held_out_texts(spark):
    texts, labels = labelled(spark, lambda text, seed: " ".join(w for w in text.split() for _ in range(4)) if seed % 2 else text.upper())
    model = quality.fit(texts, labels, "mark")
    rows = texts.select("doc_id", quality.quality_score(model, texts["text"]).alias("found")).where("doc_id >= 200").collect()
    assert np.mean([(r.found >= 0.5) == (r.doc_id % 3 == 0) for r in rows]) > 0.95
    odd = documents(spark, ODD)
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_score(model, odd["text"])).collect())


def test_classifiers_without_two_classes(spark):
    texts, labels = labelled(spark, insult)
    for none in (labels.limit(0), labels.where("mark = 1")):
        scores = quality.fit(texts, none, "mark").scorer()(["a b", None])
        assert scores[0] == scores[1]
        assert len(toxicity.scorer(toxicity.fit(texts, none, "mark"))(["a b", None])) == 2


def test_urls_follow_rules_and_then_the_models(spark):
    rules = (("allow", "org", "/"), ("block", "bad.org", "/x/"), ("block", "com", "/"))
    good = [f"http://{a}{b}.org/read/{a}" for a, b in itertools.product("news lore wiki atlas".split(), "land ville ton".split())]
    bad = [f"http://{a}{b}.com/win/{a}" for a, b in itertools.product("casino jackpot cheapbet spins".split(), "777 888 999".split())]
    new = [(100, "http://newsville.net/read/lore"), (101, "http://casino999.net/win/jackpot"), (102, None), (103, "no scheme"), (104, "HTTP://A.BAD.ORG/x/1?q#f"), (105, "http://notorg/a")]
    pages = spark.createDataFrame(list(enumerate(good * 3 + bad * 3)) + new + new, "page_id long, url string")
    found = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    assert urls.judge_urls(pages, rules).count() == pages.count()
    assert (found[0].rule, found[0].verdict, found[40].verdict) == ("org/", "allow", "block")
    assert (found[100].verdict, found[101].verdict) == ("allow", "block")
    assert (found[102].host, found[102].path, found[103].host, found[105].rule) == ("", "", "", None)
    assert (found[104].host, found[104].path, found[104].rule, found[104].verdict) == ("a.bad.org", "/x/1", "bad.org/x/", "block")
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_license_notices_are_found_wherever_they_stand(spark):
    texts = list(ODD)
    for name, notices in licenses.NOTICES.items():
        texts += [f"{sentence(at, at)}\n{notice.upper()}\n{sentence(at + 1, 50)}" for at, notice in zip((0, 7, 333), notices)]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert found == {(len(ODD) + i, name) for i, name in enumerate(name for name, notices in licenses.NOTICES.items() for _ in notices)}


def test_short_and_differently_worded_notices(spark):
    worded = {
        "(c) 2020 Somebody. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "all rights reserved": "LicenseRef-All-Rights-Reserved",
        "You may use this file under the terms of the MIT license": "MIT",
        "# SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License": "CC-BY-SA-3.0",
        "Shared under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "The data is published under CC0.": "CC0-1.0",
        "distributed under the ISC license": "ISC",
        "Everything here is released under the GPLv2": "GPL-2.0",
        "Released under the 3-clause BSD.": "BSD-3-Clause",
        "Distributed under the new BSD terms.": "BSD-3-Clause",
        "Available under MIT.": "MIT",
        "Copying is permitted under the terms of the GNU Free Documentation License, Version 1.2 or any later version": "GFDL-1.2",
        "made available under the Eclipse Public License v2.0": "EPL-2.0",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Licence": "CC-BY-NC-SA-4.0",
    }
    found = licenses.find_licenses(documents(spark, [*worded, "The MIT license is short, and all rights are reserved."])).collect()
    assert {r.doc_id: r.license for r in found} == dict(enumerate(worded.values()))
    assert len(found) == len(worded)


def test_related_licenses_are_told_apart(spark):
    free = licenses.NOTICES["GPL-3.0"][1]
    texts = {
        free.replace("version 3", "version 2"): ["GPL-2.0"],
        free.replace("GNU General", "GNU Affero General"): ["AGPL-3.0"],
        free.replace("GNU General", "GNU Lesser General"): ["LGPL-3.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        free.replace("version 3", "version 2") + " " + free.replace("GNU General", "GNU Lesser General"): ["GPL-2.0", "LGPL-3.0"],
        free.replace("any later", "some later"): ["GPL-3.0"],
    }
    found = licenses.find_licenses(documents(spark, [text.replace("{", "").replace("}", "") for text in texts])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, names in enumerate(texts.values()) for name in names]


def test_windows_retrieve_every_damaged_notice():
    known = licenses.WordHashes()
    passages = [licenses.Passage(name, text, known) for name, texts in licenses.NOTICES.items() for text in texts]
    windows = [licenses.Windows([passage]) for passage in passages]
    rng, texts, held, missing = random.Random(1), [], [], 0
    for passage, text in zip(passages, (text for texts in licenses.NOTICES.values() for text in texts)):
        for turn in range(40):
            words = text.split()
            if damaged := turn % 2 and len(words) > 20:
                words[rng.randrange(len(words))] = "changed"
            texts.append(known.of(" ".join([sentence(rng.random(), rng.randrange(1, 90)), *words, sentence(rng.random(), 40)]))[0])
            held.append((passage, damaged))
    found = licenses._retrieved(texts, windows)
    for number, (words, (passage, damaged)) in enumerate(zip(texts, held)):
        exact = {p for p in passages if any(p.matches(licenses._shingles(words)))}
        assert exact <= found[number]
        missing += passage not in exact
        assert passage in exact or damaged
    assert missing < len(texts) // 4


def test_licenses_of_empty_and_repeated_rows(spark):
    rows = documents(spark, ["Available under MIT.", None])
    assert licenses.find_licenses(rows.limit(0)).count() == 0
    assert [(r.doc_id, r.license, r.share, r.word) for r in licenses.find_licenses(rows.union(rows)).collect()] == [(0, "MIT", 1.0, 1)] * 2


def cheapest(roles):
    """Least cost over all ways to relabel, with the cost of each border between turns."""
    best = 1 << 40
    for chosen in itertools.product(range(3), repeat=len(roles)):
        steps = zip([chat.START, *chosen], chosen)
        cost = sum(chat.STEPS[step][0] for step in steps) + sum(chat.RELABEL for a, b in zip(roles, chosen) if a != chat.ROLES[b])
        best = min(best, cost + chat.ENDS[chosen[-1]])
    return best


def test_chat_repair_is_cheapest_and_legal(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART", 2)
    rng = random.Random(4)
    talks = {c: [rng.choice(["system", "user", "assistant", None, "tool"]) for _ in range(rng.randint(1, 6))] for c in range(80)}
    rows = [(c, t, role, f"<|im_start|>{c} {t}") for c, roles in talks.items() for t, role in enumerate(roles)]
    turns = spark.createDataFrame([*rows, rows[0], (None, 1, "user", "x"), (99, None, "USER ", None)], "conv_id long, turn long, role string, text string")
    found = chat.render_conversations(turns).toPandas().sort_values("part").groupby("conv_id").agg({"text": "".join, "cost": "sum"})
    assert len(found) == 81
    for c, roles in talks.items():
        text = found.text[c]
        said = [piece.split("\n")[0] for piece in text.split("<|im_start|>")[1:]]
        assert text.count("<|im_end|>") == len(said)
        assert all(chat.ROLES.index(b) in chat.LEGAL[chat.ROLES.index(a) if a else chat.START] for a, b in zip([None, *said], said))
        assert all(f"{c} {t}" in text for t in range(len(roles)))
        assert found.cost[c] == cheapest(roles)
    assert chat.render_conversations(turns.limit(0)).count() == 0
