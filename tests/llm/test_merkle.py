"""The manifest's roots and proofs against a plain tree over lists, and tampered rows that no longer fit."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from mercato.llm import jobs, merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def told(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over these nodes and each one's siblings up to it, as (left, right) per level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            run = nodes[i - i % 3 : i - i % 3 + 3]
            way.append(("".join(run[: i % 3]), "".join(run[i % 3 + 1 :])))
        nodes, at = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], ways


def plain(rows):
    """(group, id, leaf) rows to a multiset of (group, id, leaf, subroot, root, siblings)."""
    groups = defaultdict(list)
    for group, i, leaf in rows:
        groups[group].append((i is not None, i or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, upper = climb([t[0] for t in trees])
    return Counter((g, i if known else None, leaf, subroot, root, "".join(a + b for a, b in way + above))
                   for g, (subroot, ways), above in zip(names, trees, upper) for (known, i, leaf), way in zip(sorted(groups[g]), ways))


def check(spark, rows, **how):
    got = merkle.prove(spark.createDataFrame(rows, "source string, doc_id long, leaf string"), "source", "doc_id", "leaf", **how)
    got = got.withColumn("told", merkle.siblings("proof")).withColumn("again", merkle.fold(got.leaf, "proof")).collect()
    assert Counter((r.source, r.doc_id, r.leaf, r.subroot, r.root, r.told) for r in got) == plain(rows)
    assert all(r.again == r.root for r in got)


def test_groups_of_all_sizes(spark):
    sizes = {None: 5, "": 1, "a": 2, "b": 3, "é": 4, "z": 9, "zz": 10, "hot": 3 * 3**merkle.HEIGHT + 1}
    check(spark, [(g, i * 7 % 100_003, sha(str(g), str(i))) for g, n in sizes.items() for i in range(n)])


def test_null_and_repeated_rows(spark):
    check(spark, [("a", None, sha("x")), ("a", None, sha("x")), ("a", 1, sha("y")), ("a", 1, sha("y")), ("a", 1, sha("b")), (None, None, sha("n"))])
    check(spark, [("a", 1, sha("x"))])
    empty = spark.createDataFrame([], "source string, doc_id long, leaf string")
    assert merkle.prove(empty, "source", "doc_id", "leaf").count() == 0


def test_more_groups_than_a_block_holds(spark):
    check(spark, [(f"g{i % 100}", i, sha(str(i))) for i in range(400)] + [("big", i, sha(str(i))) for i in range(800)], highest=2)


def test_other_columns_stay(spark):
    names = ["tree", "position", "node", "row", "size", "proof", "_at", "number"]
    rows = spark.createDataFrame([("s", i, sha(str(i)), *names) for i in range(5)], ["source", "doc_id", "leaf", *names])
    got = merkle.prove(rows, "source", "doc_id", "leaf").collect()
    assert len(got) == 5 and all(r[n] == n for r in got for n in names if n != "proof")


@pytest.mark.parametrize("levels", [1, 2, 5, 8])
def test_layout_gives_every_node_one_address(levels):
    places = np.concatenate(merkle.layout(levels))
    assert sorted(places) == list(range((3**levels - 1) // 2))
    if levels == 8:  # the upper half comes first, then one whole subtree after the other
        assert max(map(max, merkle.layout(8)[:4])) == 39 and merkle.layout(8)[7][26] < 80 <= merkle.layout(8)[4][1]


def test_proofs_find_the_tampered_documents(spark, tables_dir):
    root = f"{tables_dir}/sf0.001"
    docs = jobs.table(spark, root, "documents").collect()
    rows = {r.doc_id: r for r in jobs.manifest_proofs(spark, root).collect()}
    expected = plain([(d.source, d.doc_id, told(d.doc_id, d.source, d.lang, d.n_chars, d.text)) for d in docs])
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows.values()) == \
        Counter((i, leaf, subroot, top, sha(proof)) for _, i, leaf, subroot, top, proof in expected)
    for d in docs:
        damaged = zlib.crc32(str(d.doc_id).encode()) % 2 == 0 and "\n" in (d.text or "")
        assert rows[d.doc_id].verified == (not damaged)
        assert (rows[d.doc_id].folded_root == rows[d.doc_id].root) == (not damaged)
