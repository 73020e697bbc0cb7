"""License notices: the alignment itself, and notices placed in invented prose."""

from __future__ import annotations

from mercato.llm.license_scan import NOTICES, align, find_notices, templates


def test_align_takes_anchors_in_order_and_fills_gaps():
    assert align("a b c x d e".split(), "a b y c d e".split()) == [(0, 0), (1, 1), (2, 3), (4, 4), (5, 5)]
    assert align("the x the y the".split(), "the q x the the".split()) == [(0, 0), (1, 2), (2, 3), (4, 4)]
    assert align([], ["a"]) == align(["b"], ["a"]) == []


def test_notices_in_prose(corpus, prose):
    rows, want = [], []
    for i, (name, notice) in enumerate(sorted(NOTICES.items())):
        rows += [f"{prose(50 * i, i)} {notice.upper()} {prose(20, 90 + i)}", f"{notice} the {prose(30, i)} {notice}", prose(100, 200 + i)]
        want += [(3 * i, name, 50 * i), (3 * i + 1, name, 0), (3 * i + 1, name, 31 + len(notice.split()))]
    found = find_notices(corpus(rows), NOTICES).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in found) == want
    assert all(r.coverage == 1 for r in found)


def test_changed_notice_and_odd_rows(corpus, prose):
    changed = "This document is licensed under the GNU Public License, version 3."
    far = " ".join(w + " " + prose(40, i) for i, w in enumerate(NOTICES["GPL-3.0"].split()))
    docs = corpus([(None, changed), (1, None), (2, ""), (3, far), (4, prose(60_000, 1) + " " + changed), (4, changed)], license="clash")
    found = find_notices(docs, NOTICES).collect()
    assert sorted((str(r.doc_id), r.license, r.first_word) for r in found) == [
        ("4", "GPL-3.0", 0), ("4", "GPL-3.0", 60_000), ("None", "GPL-3.0", 0)]
    assert find_notices(corpus([]), NOTICES).count() == find_notices(docs, {}).count() == 0


def test_names_and_versions_must_fit(corpus):
    texts = {"Released under the BSD License.": "BSD", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Released under the Foo License.": None,
             "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", "Licensed under CC BY-NC 3.0.": None,
             "This work is licensed under a Creative Commons Attribution Share Alike 4.0 International License": "CC-BY-SA-4.0"}
    found = {r.doc_id: r.license for r in find_notices(corpus(list(texts)), templates()).collect()}
    assert [found.get(i) for i in range(len(texts))] == list(texts.values())


def test_headers_and_full_texts(corpus, prose):
    want, rows = [], []
    for name, notices in templates().items():
        for notice in notices:
            want.append((len(rows), name, 30))
            rows.append(f"{prose(30, len(rows))} {notice} {prose(30, 500 + len(rows))}")
    found = find_notices(corpus(rows), templates()).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in found) == want
    commented = "# " + templates()["MIT"][-1].replace("\n", "\n# ")
    (row,) = find_notices(corpus([commented]), templates()).collect()
    assert (row.license, row.coverage, row.first_word) == ("MIT", 1, 1)


def test_notices_close_together(corpus):
    mit, text = NOTICES["MIT"], templates()["MIT"][-1]
    docs = corpus([f"one {mit} two {mit} three", f"a b {text} Copyright holders of c {text} d"])
    assert sorted((r.doc_id, r.license, r.first_word) for r in find_notices(docs, templates()).collect()) == [
        (0, "MIT", 1), (0, "MIT", 7), (1, "MIT", 2), (1, "MIT", 6 + len(text.split()))]
