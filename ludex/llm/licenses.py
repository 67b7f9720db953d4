"""Finds license notices in documents.

Notices are known as passages: quotes of a license or of its standard notice,
and short phrases that name a license, put together from ``LEADS`` and ``NAMES``.
A passage is a set of five-word shingles; one of fewer words is a single shingle.

Each text is cut into overlapping windows of every passage length.  MinHash values
of a window retrieve the passages that it may hold.  Unrelated texts share no
shingles, so bands of one value tell enough, and there are as many bands as it
takes to miss at most one notice in ``1 / MISS``.  Then the shingles themselves decide.

Related licenses share most of their words.  So a passage also needs the words
in braces, which tell its license apart, and of notices that overlap only the
longest counts.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from ludex.llm.near_text import SHINGLE

SHARE = 0.8
#: Chance that no band of the nearest window leads to a passage that is there.
MISS = 1e-4
#: Words whose windows are hashed together.
CHUNK = 1 << 16

#: ASCII marks part words, as spaces do.
_SPACED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
#: Words that are left out, as notices use them freely.
FILLERS = frozenset(b"the a an of terms conditions provisions version v".split())

_FREE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {%s} Public License as "
    "published by the Free Software Foundation, either {version %s} of the License, or (at your option) any later version."
)
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"

#: Passages that are commonly put into files and pages, by their SPDX license identifiers.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, {Version 2.0}.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "GPL-3.0": ["This work is licensed under the {GNU General} Public License, {version 3}.", _FREE % ("GNU General", "3")],
    "GPL-2.0": ["This work is licensed under the {GNU General} Public License, {version 2}.", _FREE % ("GNU General", "2")],
    "LGPL-3.0": [_FREE % ("GNU Lesser General", "3")],
    "LGPL-2.1": [_FREE % ("GNU Lesser General", "2.1")],
    "AGPL-3.0": [_FREE % ("GNU Affero General", "3")],
    "BSD-3-Clause": [_BSD],
    "BSD-2-Clause": [
        f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the {distribution. THIS SOFTWARE} IS PROVIDED BY"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC-BY-NC-4.0": ["Licensed under {CC BY-NC 4.0}.", "This work is licensed under a Creative Commons {Attribution-NonCommercial 4.0} International License."],
    "CC-BY-4.0": ["Licensed under {CC BY 4.0}.", "This work is licensed under a Creative Commons {Attribution 4.0} International License."],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

#: What stands before the name of a license in a notice.
LEADS = ("under", "license", "licensed", "license is", "license or", "license and", "identifier", "subject to")

#: How licenses are named. "/" parts words of equal meaning, and "?" ends a word that may be left out.
NAMES = {
    "Apache-2.0": ["apache software? license? 2"],
    "MIT": ["mit/expat"],
    "ISC": ["isc"],
    "Zlib": ["zlib"],
    "BSL-1.0": ["boost software? license? 1"],
    "BSD-3-Clause": ["bsd 3/three clause", "3/three clause bsd", "new/modified/revised bsd"],
    "BSD-2-Clause": ["bsd 2/two clause", "2/two clause bsd", "simplified/freebsd bsd"],
    "MPL-2.0": ["mozilla public license? 2", "mpl 2", "mplv2"],
    "EPL-1.0": ["eclipse public license? 1", "epl 1"],
    "EPL-2.0": ["eclipse public license? 2", "epl 2"],
    "GPL-2.0": ["gnu? general public license? 2", "gnu? gpl 2", "gnu? gplv2"],
    "GPL-3.0": ["gnu? general public license? 3", "gnu? gpl 3", "gnu? gplv3"],
    "LGPL-2.1": ["gnu? lesser general public license? 2 1", "gnu? lgpl 2 1", "gnu? lgplv2 1"],
    "LGPL-3.0": ["gnu? lesser general public license? 3", "gnu? lgpl 3", "gnu? lgplv3"],
    "AGPL-3.0": ["gnu? affero general public license? 3", "gnu? agpl 3", "gnu? agplv3"],
    "GFDL-1.2": ["gnu? free documentation license? 1 2", "gnu? gfdl/fdl 1 2"],
    "GFDL-1.3": ["gnu? free documentation license? 1 3", "gnu? gfdl/fdl 1 3"],
    "CC0-1.0": ["cc0", "creative commons zero/cc0"],
    "Unlicense": ["unlicense"],
}
for _kind, _words in {
    "BY": "", "BY-SA": " share? sharealike/alike", "BY-ND": " no? noderivatives/noderivs/derivatives/derivs", "BY-NC": " non? noncommercial/commercial",
    "BY-NC-SA": " non? noncommercial/commercial share? sharealike/alike",
    "BY-NC-ND": " non? noncommercial/commercial no? noderivatives/noderivs/derivatives/derivs",
}.items():
    for _number in "34":
        NAMES[f"CC-{_kind}-{_number}.0"] = [f"cc {_kind.lower().replace('-', ' ')} {_number}", f"creative commons attribution{_words} international? {_number}"]


def named() -> Iterator[tuple[str, str]]:
    """Each license with the phrases that name it in a notice."""
    for license, names in NAMES.items():
        for name in names:
            choices = [[*word.rstrip("?").split("/"), *[""] * word.endswith("?")] for word in name.split()]
            for *words, last in itertools.product(*choices):
                yield from ((license, " ".join([lead, *words, "{%s}" % last])) for lead in LEADS)


class Match(NamedTuple):
    """A notice with its number of words found, its share and the words from ``start`` to ``end``."""

    words: int
    share: float
    start: int
    end: int
    license: str


class Passage:
    """The shingles of a passage, and for each phrase in braces those that hold it."""

    def __init__(self, license: str, text: str, known: WordHashes) -> None:
        self.license = license
        words = known.of(text)[0]
        self.size = min(SHINGLE, len(words))
        shingles = _shingles(words)[self.size - 1].tolist()
        self.needed = []
        for phrase in re.finditer(r"\{(.*?)\}", text):
            first, size = len(known.of(text[: phrase.start()])[0]), len(known.of(phrase[1])[0])
            self.needed.append(set(shingles[max(0, first + size - self.size) : first + 1]))
        self.shingles = {shingle: at for at, shingle in reversed([*enumerate(shingles)])}
        self.hashes = np.array([*self.shingles], np.uint64)

    def matches(self, text: list[np.ndarray]) -> Iterator[Match]:
        """Where enough of the passage stands in its order in a text, given by its shingles of each size.

        Shingles of one notice agree in where the passage would begin, up to the words put in or left out.
        """
        places = np.flatnonzero(np.isin(text[self.size - 1], self.hashes))
        shingles = text[self.size - 1][places].tolist()
        own = sorted((at - self.shingles[shingle], at, shingle) for at, shingle in zip(places.tolist(), shingles))
        size, after, inside = len(self.shingles), 0, Counter()
        for k, (begin, _, shingle) in enumerate(own):
            while after < len(own) and own[after][0] <= begin + size // 4:
                inside[own[after][2]] += 1
                after += 1
            if len(inside) >= SHARE * size and all(phrase & inside.keys() for phrase in self.needed):
                found = [at for _, at, _ in own[k:after]]
                yield Match(len(inside) + self.size - 1, len(inside) / size, min(found), max(found) + self.size, self.license)
            inside[shingle] -= 1
            if not inside[shingle]:
                del inside[shingle]


class Windows:
    """MinHash bands of all passages with the same number of shingles, looked up by windows of a text."""

    def __init__(self, passages: list[Passage]) -> None:
        count = len(passages[0].shingles)
        self.size, self.step = passages[0].size, max(1, count // 4)
        # A window holds the notice wherever it begins, with a quarter of its length put in.
        self.width = count + count // 4 + self.step - 1
        self.bands = bands(count, self.width)
        self.passages = [defaultdict(list) for _ in range(self.bands)]
        for passage in passages:
            for band, known in enumerate(self.passages):
                known[int(_mixed(passage.hashes, band).min())].append(passage)
        self.values = [np.array([*known], np.uint32) for known in self.passages]
        self.marked = np.zeros((self.bands, 1 << 16), bool)
        for marked, values in zip(self.marked, self.values):
            marked[values >> 16] = True

    def retrieve(self, least: list[np.ndarray], band: int) -> Iterator[tuple[int, Passage]]:
        """Windows with the passages that share their value; ``least[k]`` has the minima of 2**k shingles."""
        level = self.width.bit_length() - 1
        last = self.width - (1 << level)
        low = least[level]
        found = np.minimum(low[: len(low) - last : self.step], low[last :: self.step])
        places = np.flatnonzero(self.marked[band][found >> 16])
        places = places[np.isin(found[places], self.values[band])]
        for place, value in zip(places.tolist(), found[places].tolist()):
            yield from ((place * self.step, passage) for passage in self.passages[band][value])


def bands(count: int, width: int) -> int:
    """Bands of one value that find a passage of ``count`` shingles in a window, of which enough are there."""
    least = math.ceil(SHARE * count)
    apart = 1 - least / (width + count - least)
    return math.ceil(math.log(MISS) / math.log(apart)) if apart else 1


def find_licenses(documents: DataFrame, notices: Mapping[str, list[str]] = NOTICES) -> DataFrame:
    """Notices found in whole documents.

    Words are runs of letters and digits, compared without case.  Returns a
    row for each document and license found in it: ``doc_id``, ``license``,
    ``share`` (of the best passage's shingles, 0.8 or more) and ``word`` (the
    number of words before it).  Null and empty texts have no licenses, repeated
    rows give repeated results, and an empty table gives none.
    """
    texts = documents.select("doc_id", "text")
    return texts.mapInPandas(lambda batches: _found(batches, notices), "doc_id long, license string, share double, word long")


class WordHashes(dict):
    """Hashes of words, each computed once; emptied when it holds too many.  Fillers have the hash 0."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        plain = word[1:] if word[:1] == b"v" and word[1:].isdigit() else word.replace(b"licence", b"license")
        self[word] = hashed = 0 if plain in FILLERS else xxhash.xxh3_64_intdigest(plain)
        return hashed

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of a text's words without fillers, and the place of each among all words."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().translate(_SPACED).split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        places = np.flatnonzero(hashes)
        return hashes[places], places


def _shingles(words: np.ndarray) -> list[np.ndarray]:
    """Hashes of all runs of one word, two words and so on, in the order of the text."""
    out = [words]
    for size in range(1, SHINGLE):
        before = out[-1][: max(0, len(words) - size)]
        out.append((before ^ (before >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[size:])
    return out


def _mixed(shingles: np.ndarray, band: int) -> np.ndarray:
    """The values of a band, whose smallest stands for a set."""
    factor = xxhash.xxh3_64_intdigest(band.to_bytes(4, "little")) | 1
    return ((shingles ^ (shingles >> np.uint64(31))) * np.uint64(factor) >> np.uint64(32)).astype(np.uint32)


def _found(batches: Iterator[pd.DataFrame], notices: Mapping[str, list[str]]) -> Iterator[pd.DataFrame]:
    known = WordHashes()
    alike = defaultdict(list)
    for license, text in [*((license, text) for license, some in notices.items() for text in some), *named()]:
        passage = Passage(license, text, known)
        alike[passage.size, len(passage.shingles)].append(passage)
    windows = [Windows(passages) for passages in alike.values()]
    for batch in batches:
        out, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            texts.append((doc_id, *known.of(text)))
            size += len(texts[-1][1])
            if size >= CHUNK:
                out += _notices(texts, windows)
                texts, size = [], 0
        out += _notices(texts, windows)
        yield pd.DataFrame(out, columns=["doc_id", "license", "share", "word"])


def _notices(texts: list[tuple[int, np.ndarray, np.ndarray]], windows: list[Windows]) -> Iterator[tuple[int, str, float, int]]:
    """The best notice of each license in each text."""
    for number, passages in _retrieved([words for _, words, _ in texts], windows).items():
        doc_id, words, places = texts[number]
        shingles = _shingles(words)
        matches = [match for passage in passages for match in passage.matches(shingles)]
        best = {}
        for match in _apart(matches, len(words)):
            best[match.license] = max(best.get(match.license, (0, 0)), (match.share, -match.start))
        yield from ((doc_id, license, share, int(places[-start])) for license, (share, start) in best.items())


def _retrieved(texts: list[np.ndarray], windows: list[Windows]) -> dict[int, set[Passage]]:
    """The passages that each text may hold.  Texts are hashed as one; a window over several counts for each."""
    ends = np.cumsum([len(words) for words in texts])
    shingles = _shingles(np.concatenate([np.zeros(0, np.uint64), *texts]))
    # The last windows reach beyond the end, where no value is the smallest.
    beyond = np.full(2 * max(some.width for some in windows), -1, np.int32).view(np.uint32)
    found = defaultdict(set)
    for size in {some.size for some in windows}:
        same = [some for some in windows if some.size == size]
        for band in range(max(some.bands for some in same)):
            asked = [some for some in same if band < some.bands]
            least = [np.concatenate([_mixed(shingles[size - 1], band), beyond])]
            while 1 << len(least) <= max(some.width for some in asked):
                half = 1 << (len(least) - 1)
                least.append(np.minimum(least[-1][:-half], least[-1][half:]))
            for some in asked:
                for place, passage in some.retrieve(least, band):
                    first, last = np.searchsorted(ends, [place, place + some.width - 1], "right")
                    for number in range(first, min(last + 1, len(texts))):
                        found[number].add(passage)
    return found


def _apart(matches: list[Match], words: int) -> Iterator[Match]:
    """The longest match of each place."""
    taken = np.zeros(words if matches else 0, bool)
    for match in sorted(matches, key=lambda match: (-match.words, -match.share, match.start)):
        if not taken[match.start : match.end].any():
            taken[match.start : match.end] = True
            yield match
