"""License notices in texts, found by patience alignment with notice templates.

An alignment anchors on words that stand once in both texts, keeps the longest run of anchors in the same order, and
aligns each gap between them in the same way. The share of the template's words that get a partner is its coverage.
Only passages that hold enough of a template's words close together are aligned, so a long text is never aligned whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import Words, map_texts, text_bytes, words

#: Sentences by which works are put under a license, by SPDX identifier, or by family where they name no version.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL": "This work is licensed under the GNU General Public License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL": "This work is licensed under the GNU Lesser General Public License.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD": "Released under the BSD License.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

_GNU = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
        "the Free Software Foundation; either version {2} of the License, or (at your option) any later version.")
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."

#: Other usual notices of the same licenses.
HEADERS = {
    "GPL-2.0": [_GNU.format("program", "General Public License", "2"), "Licensed under the GPLv2."],
    "GPL-3.0": [_GNU.format("program", "General Public License", "3"), "Licensed under the GPLv3."],
    "LGPL-2.1": [_GNU.format("library", "Lesser General Public License", "2.1")],
    "LGPL-3.0": [_GNU.format("library", "Lesser General Public License", "3")],
    "AGPL-3.0": [_GNU.format("program", "Affero General Public License", "3")],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": [_CC.format("Attribution-ShareAlike"), _CC.format("Attribution Share Alike")],
    "CC-BY-NC-4.0": [_CC.format("Attribution-NonCommercial"), _CC.format("Attribution Non Commercial")],
    "CC-BY-ND-4.0": [_CC.format("Attribution-NoDerivatives"), "Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-SA-4.0": [_CC.format("Attribution-NonCommercial-ShareAlike"), "Licensed under CC BY-NC-SA 4.0."],
    "CC-BY-NC-ND-4.0": [_CC.format("Attribution-NonCommercial-NoDerivatives"), "Licensed under CC BY-NC-ND 4.0."],
}

#: Words that tell a license and its version from others, the rarest first. Those that a template has must be in the text.
NAMING = {
    "MIT": "mit sublicense",
    "ISC": "fee",
    "Apache-2.0": "apache 2.0",
    "GPL": "gnu",
    "GPL-1.0": "gnu 1",
    "GPL-2.0": "gplv2 gnu 2",
    "GPL-3.0": "gplv3 gnu 3",
    "LGPL": "gnu lesser",
    "LGPL-2.0": "gnu library 2",
    "LGPL-2.1": "gnu lesser 2.1",
    "LGPL-3.0": "gnu lesser 3",
    "AGPL-3.0": "affero 3",
    "GFDL-1.2": "gnu documentation 1.2",
    "GFDL-1.3": "gnu documentation 1.3",
    "MPL-1.1": "netscape 1.1",
    "MPL-2.0": "mozilla 2.0",
    "Artistic-1.0": "artistic",
    "BSD": "bsd",
    "BSD-2-Clause": "2-clause bsd redistributions",
    "BSD-3-Clause": "3-clause bsd-style bsd redistributions endorse",
    "CC0-1.0": "cc0 1.0",
    "CC-BY-4.0": "by attribution 4.0",
    "CC-BY-SA-4.0": "by-sa attribution-sharealike attribution share 4.0",
    "CC-BY-NC-4.0": "by-nc attribution-noncommercial attribution non 4.0",
    "CC-BY-ND-4.0": "by-nd attribution-noderivatives 4.0",
    "CC-BY-NC-SA-4.0": "by-nc-sa attribution-noncommercial-sharealike 4.0",
    "CC-BY-NC-ND-4.0": "by-nc-nd attribution-noncommercial-noderivatives 4.0",
}


def templates() -> dict[str, list[str]]:
    """All notices by license: NOTICES, HEADERS and the full texts in the folder ``licenses``."""
    found = {name: [notice, *HEADERS.get(name, [])] for name, notice in NOTICES.items()}
    found = HEADERS | found
    for file in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        found[file.stem] = [*found.get(file.stem, []), file.read_text(encoding="utf-8")]
    return found


def _bare_words(texts: pa.Array) -> Words:
    """Words without punctuation around them; marks between two letters or digits stay, as in 2.0 and BY-NC."""
    raw, at = text_bytes(texts)
    solid = _LETTER[raw]
    inner = np.zeros(len(raw), bool)
    inner[1:-1] = solid[:-2] & solid[2:]
    edges = np.concatenate([at[:-1], at[1:] - 1])
    inner[edges[(edges >= 0) & (edges < len(raw))]] = False
    bare = np.where(solid | inner, raw, np.uint8(32))
    return words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(bare)))


_LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _once(items: list) -> dict:
    counts = Counter(items)
    return {x: i for i, x in enumerate(items) if counts[x] == 1}


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs of places (in text, in template) with equal words, both rising."""
    found, work = [], [(0, len(text), 0, len(template))]
    while work:
        a, b, c, d = work.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        own, theirs = _once(text[a:b]), _once(template[c:d])
        anchors = _rising(sorted((i + a, theirs[x] + c) for x, i in own.items() if x in theirs))
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            work += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(found)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first places, whose second places rise too."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        before.append(last[at - 1] if at else -1)
        tops[at : at + 1], last[at : at + 1] = [j], [n]
    run, n = [], last[-1] if last else -1
    while n >= 0:
        run.append(pairs[n])
        n = before[n]
    return run[::-1]


def _passages(hits: np.ndarray, size: int, need: int, end: int) -> list[tuple[int, int]]:
    """Stretches of text around places where ``need`` of the ``hits`` lie within twice a template's ``size``."""
    if len(hits) < need:
        return []
    close = np.flatnonzero(hits[need - 1 :] - hits[: len(hits) - need + 1] < 2 * size)
    found: list[tuple[int, int]] = []
    for i in close:
        a, b = int(hits[i]) - size, int(hits[i + need - 1]) + size + 1
        if found and hits[i] <= found[-1][1] - size:
            a, b = found[-1][0], max(b, found[-1][1])
            found.pop()
        found.append((a, b))
    return [(max(0, a), min(end, b)) for a, b in found]


def _around(places: np.ndarray, at: int, hits: np.ndarray, size: int, need: int, end: int) -> list[tuple[int, int]]:
    """Stretches as long as the template and a little longer, by the places of its word number ``at``.

    They part notices that stand close together.
    """
    room = np.repeat([0, size // 8], len(places))
    starts = np.maximum(np.tile(places, 2) - at - room, 0)
    stops = np.minimum(np.tile(places, 2) - at + size + room, end)
    full = np.searchsorted(hits, stops) - np.searchsorted(hits, starts) >= need
    return list(zip(starts[full].tolist(), stops[full].tolist()))


def find_notices(docs: DataFrame, notices: Mapping[str, str | list[str]], coverage: float = 0.8) -> DataFrame:
    """(doc_id, license, coverage, first_word, n_words): every passage that covers enough of a notice and has its NAMING words.

    Words are compared without case and without punctuation around them, and counted as they stand between white space.
    Of notices whose passages overlap, the one with the most words in common stays, then the
    densest. Null and empty texts hold nothing;
    repeated rows and null ids are reported like others.
    """
    known = []
    for name in sorted(notices):
        for notice in [notices[name]] if isinstance(notices[name], str) else notices[name]:
            template = _bare_words(pa.array([notice], pa.string())).hashes
            naming = _bare_words(pa.array([NAMING.get(name, "")], pa.string())).hashes
            naming = naming[np.isin(naming, template)]
            kinds = np.unique(template)
            pivot = int(np.flatnonzero(template == naming[0])[0]) if len(naming) else 0
            known.append((name, template.tolist(), kinds, set(naming.tolist()), pivot, set((naming[:1] if len(naming) else kinds).tolist())))
    signs = np.array(sorted(set().union(*(k[-1] for k in known))), np.uint64)

    def scan(part: pa.RecordBatch) -> pa.RecordBatch:
        found = _bare_words(part["text"])
        raw, at = text_bytes(part["text"])
        rows = []
        place = np.flatnonzero(np.isin(found.hashes, signs))
        bounds = np.searchsorted(place, found.first)
        for i in np.flatnonzero(np.diff(bounds) > 0):
            own = found.hashes[found.first[i] : found.first[i + 1]]
            present = set(found.hashes[place[bounds[i] : bounds[i + 1]]].tolist())
            matches = []
            for name, template, kinds, naming, pivot, sign in known:
                if present.isdisjoint(sign):
                    continue
                need = int(np.ceil(coverage * len(template)))
                hits = np.flatnonzero(np.isin(own, kinds))
                passages = _passages(hits, len(template), need, len(own))
                if passages:
                    passages += _around(np.flatnonzero(own == np.uint64(template[pivot])), pivot, hits, len(template), need, len(own))
                for a, b in passages:
                    pairs = align(own[a:b].tolist(), template)
                    if len(pairs) >= need and naming <= {template[t] for _, t in pairs}:
                        matches.append((len(pairs), len(pairs) / len(template), name, a + pairs[0][0], a + pairs[-1][0]))
            taken: list[tuple[int, int]] = []
            for _, share, name, first, last in sorted(matches, key=lambda m: (-m[0], -m[1], m[4] - m[3], m[2], m[3])):
                if all(last < a or first > b for a, b in taken):
                    taken.append((first, last))
                    # the same words as counted between white space
                    first, last = (len(raw[at[i] : found.starts[found.first[i] + n] + 1].tobytes().split()) - 1 for n in (first, last))
                    rows.append((int(i), name, share, first, last - first + 1))
        row, *columns = zip(*rows) if rows else [[]] * 5
        types = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
        return pa.record_batch([part["doc_id"].take(pa.array(row, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))],
                               ["doc_id", "license", "coverage", "first_word", "n_words"])

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), scan,
                     "doc_id long, license string, coverage double, first_word long, n_words long")
