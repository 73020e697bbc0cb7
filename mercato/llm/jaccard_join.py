"""Exact Jaccard join of documents on their word shingles, searched with R-trees of count vectors.

Two documents whose sets overlap enough must share one of their first shingles in any fixed order, if
"first" covers all but the overlap that they need. Documents are therefore dealt out by those shingles,
frequent ones last, which splits the search into many small ones:

1. In every group each document is paired with the group's smallest id. This joins large groups of near
   copies with as many comparisons as they have members. Groups with the same smallest id become one.
2. Where a group still holds documents that are not joined, an R-tree finds the other pairs. Shingles are
   hashed to counters, the counters are a point, and the sum of the smaller of two points' coordinates
   bounds the overlap from above; a box's largest coordinates bound it for all points inside.
3. Every surviving pair is verified on the full shingle sets, and links give connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import components
from mercato.llm.scratch import Scratch, maybe_in, split_by
from mercato.llm.words import map_texts, mix, slices, words

COUNTERS = 1 << 20
BLOCK = 1 << 14
DIMENSIONS = 256  # of the vector of a set of up to four times as many shingles; larger sets have four times as many, and so on
MEMBERS = 2000
COMPARED = 1 << 21  # coordinates compared at once, so that memory doesn't follow the vectors' length
FULL = 255  # a count of this or more, which bounds nothing


# ------------------------------------------------------------------ sets

def shingle_sets(texts: pa.Array, k: int, late: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted within it, with the text of each and each text's number of them.

    Shingles whose counter is marked in ``late`` get the top bit and so come last.
    """
    hashes, owner = words(texts).shingles(k)
    keys = hashes >> np.uint64(1)
    if late is not None:
        keys |= late[keys & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(63)
    ends = np.cumsum(np.bincount(owner, minlength=len(texts))).tolist()
    for start, end in zip([0, *ends], ends):
        keys[start:end].sort()
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], owner[new], np.bincount(owner[new], minlength=len(texts))


def _profiles(docs: DataFrame, k: int) -> DataFrame:
    """Per document its set's size and a 128-bit signature; per task, in blocks, how often each counter was hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(COUNTERS, np.int64)
        names = ["doc_id", "n", "sig_a", "sig_b", "block", "hits"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        for batch in batches:
            for part in slices(batch):
                keys, owner, n = shingle_sets(part["text"], k)
                np.add.at(hits, (keys & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
                a, b = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
                first = (np.cumsum(n) - n)[n > 0]
                if len(first):
                    a[n > 0] = np.add.reduceat(mix(keys), first)
                    b[n > 0] = np.add.reduceat(mix(keys ^ np.uint64(0x5851F42D4C957F2D)), first)
                none = pa.nulls(len(n))
                yield pa.record_batch([part["doc_id"].cast(pa.int64()), pa.array(n), pa.array(a.view(np.int64)),
                                       pa.array(b.view(np.int64)), none.cast(pa.int32()), none.cast(pa.binary())], names)
        if hits.any():
            blocks = hits.reshape(-1, BLOCK)
            none = pa.nulls(len(blocks), pa.int64())
            yield pa.record_batch([none, none, none, none, pa.array(range(len(blocks)), pa.int32()),
                                   pa.array([x.tobytes() for x in blocks], pa.binary())], schema=pa.schema(list(zip(names, kinds))))

    return docs.mapInArrow(run, "doc_id long, n long, sig_a long, sig_b long, block int, hits binary")


def _frequent(profiles: DataFrame) -> np.ndarray:
    """Marks the counters hit far more often than most: shingles there are ranked last. Of fixed size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, hits in zip(batch["block"].to_pylist(), batch["hits"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(hits.as_buffer(), np.int64)
        for block, hits in sums.items():
            usual = np.median(hits)
            marks = hits > usual + 8 * np.sqrt(usual) + 50
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array([np.packbits(marks).tobytes()], pa.binary())], ["block", "marks"])

    found = (profiles.where("block is not null").select("block", "hits").repartition(COUNTERS // BLOCK, "block")
             .mapInArrow(add, "block int, marks binary").toArrow())
    late = np.zeros((COUNTERS // BLOCK, BLOCK), bool)
    for block, marks in zip(found["block"].to_pylist(), found["marks"].to_pylist()):
        late[block] = np.unpackbits(np.frombuffer(marks, np.uint8)).astype(bool)
    return late.reshape(-1)


# ------------------------------------------------------------------ groups

def _first_shingles(docs: DataFrame, late: np.ndarray, k: int, percent: int) -> DataFrame:
    """(key, doc_id, n): the shingles of which a linked document must share one, in the common order."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(late))

    def pick(part: pa.RecordBatch) -> pa.RecordBatch:
        keys, owner, n = shingle_sets(part["text"], k, np.unpackbits(shared.value))
        rank = np.arange(len(keys)) - (np.cumsum(n) - n)[owner]
        first = rank <= (n - (percent * n + 99) // 100)[owner]
        ids = part["doc_id"].cast(pa.int64()).take(pa.array(owner[first]))
        return pa.record_batch([pa.array(keys[first].view(np.int64)), ids, pa.array(n[owner[first]].astype(np.int32))], ["key", "doc_id", "n"])

    return map_texts(docs, pick, "key long, doc_id long, n int")


def _with_pivot(rows: DataFrame) -> DataFrame:
    """(doc_id, n, pivot, pivot_n) of rows that share their key with another; the pivot is the key's smallest id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row, whose successor isn't known yet, and whether its predecessor has its key
        for batch in batches:
            if not batch.num_rows:
                continue
            key, doc, n = (batch[c].to_numpy() for c in ("key", "doc_id", "n"))
            after = np.zeros(len(key), bool)
            after[1:] = key[1:] == key[:-1]
            place = np.maximum.accumulate(np.where(after, 0, np.arange(len(key))))
            pivot, pivot_n = doc[place], n[place]
            if held is not None:
                if key[0] == held[0]:
                    start = place == 0
                    pivot[start], pivot_n[start], after[0] = held[3], held[4], True
                key, doc, n, pivot, pivot_n, after = (
                    np.concatenate([[x], y]).astype(y.dtype) for x, y in zip(held, (key, doc, n, pivot, pivot_n, after)))
            shared = after[:-1] | after[1:]
            held = tuple(x[-1] for x in (key, doc, n, pivot, pivot_n, after))
            yield pa.record_batch([pa.array(x[:-1][shared]) for x in (doc, n, pivot, pivot_n)], names)
        if held is not None and held[5]:
            yield pa.record_batch([pa.array([x]) for x in held[1:5]], names)

    names = ["doc_id", "n", "pivot", "pivot_n"]
    return rows.repartition("key").sortWithinPartitions("key", "doc_id", "n").mapInArrow(
        run, "doc_id long, n int, pivot long, pivot_n int").distinct()


class CountTree:
    """R-tree over count vectors; its boxes keep their largest coordinates and their range of set sizes."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, fan: int = 16):
        self.order = np.lexsort((counts.argmax(1), sizes))
        self.fan = fan
        self.levels = [(counts[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > fan:
            top, low, high = self.levels[-1]
            at = np.arange(0, len(top), fan)
            self.levels.append((np.maximum.reduceat(top, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))

    def search(self, counts: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) whose bound on the overlap allows a Jaccard similarity of ``percent``."""
        root = len(self.levels[-1][0])
        found: list[tuple[np.ndarray, np.ndarray]] = []
        room = max(self.fan, COMPARED // counts.shape[1])
        step = max(1, room // root)
        for at in range(0, len(sizes), step):
            ask = np.arange(at, min(at + step, len(sizes)))
            work = [(len(self.levels) - 1, np.repeat(ask, root), np.tile(np.arange(root), len(ask)))]
            while work:
                level, q, node = work.pop()
                top, low, high = self.levels[level]
                fits = (100 * high[node] >= percent * sizes[q]) & (100 * sizes[q] >= percent * low[node])
                q, node = q[fits], node[fits]
                most = np.minimum(counts[q], top[node]).sum(1, dtype=np.int64)
                fits = (100 + percent) * most >= percent * (sizes[q] + np.maximum(low[node], (percent * sizes[q] + 99) // 100))
                q, node = q[fits], node[fits]
                if level == 0:
                    found.append((q, self.order[node]))
                    continue
                block = room // self.fan
                for a in range(0, len(q), block):
                    child = (node[a : a + block, None] * self.fan + np.arange(self.fan)).reshape(-1)
                    asker = np.repeat(q[a : a + block], self.fan)
                    real = child < len(self.levels[level - 1][0])
                    work.append((level - 1, asker[real], child[real]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _level(n: np.ndarray) -> np.ndarray:
    """How often the smallest number of dimensions is taken fourfold for sets of n shingles."""
    return np.searchsorted(4 * DIMENSIONS * 4 ** np.arange(12), n)


def _count_vectors(docs: DataFrame, k: int) -> DataFrame:
    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        keys, _, n = shingle_sets(part["text"], k)
        groups = mix(keys).view(np.int64)
        ends = np.cumsum(n)
        vectors = []
        for start, end, level in zip(ends - n, ends, _level(n)):
            size = DIMENSIONS * 4 ** int(level)
            vectors.append(np.minimum(np.bincount(groups[start:end] & (size - 1), minlength=size), FULL).astype(np.uint8).tobytes())
        return pa.record_batch([part["doc_id"].cast(pa.int64()), pa.array(vectors, pa.binary())], ["doc_id", "counts"])

    return map_texts(docs, count, "doc_id long, counts binary")


def _fold(vector: bytes, size: int) -> np.ndarray:
    """Counts of a vector in ``size`` groups; a full count bounds nothing, and neither does a sum with one."""
    counts = np.frombuffer(vector, np.uint8).astype(np.int32)
    counts[counts == FULL] = 1 << 24
    return np.minimum(counts.reshape(-1, size).sum(0), 1 << 24)


def _search_groups(members: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs within each (pivot, part): ``members`` has pivot, part, side, doc_id, label, n, counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["pivot", "part"]):
            ids, labels, sizes, side = (group[c].to_numpy() for c in ("doc_id", "label", "n", "side"))
            if (labels == labels[0]).all():
                continue
            sizes, vectors = sizes.astype(np.int64), group["counts"].to_pylist()
            levels = np.array([len(v) for v in vectors])
            for size in np.unique(levels):
                # sets with vectors of this size, and those with finer ones that they may link with
                own = levels == size
                near = np.flatnonzero(own | (levels > size) & (percent * sizes <= 100 * sizes[own].max()))
                counts = np.stack([_fold(vectors[i], int(size)) for i in near])
                asks, points = side[near] == side.min(), side[near] == side.max()
                if not (asks.any() and points.any()):
                    continue
                q, p = CountTree(counts[points], sizes[near][points]).search(counts[asks], sizes[near][asks], percent)
                q, p = near[asks][q], near[points][p]
                other = (labels[q] != labels[p]) & (own[q] | own[p])
                a, b = np.maximum(ids[q], ids[p])[other], np.minimum(ids[q], ids[p])[other]
                if len(a):
                    pairs = np.unique(np.stack([a, b], 1), axis=0)
                    yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (members.repartition("pivot", "part").sortWithinPartitions("pivot", "part")
            .mapInArrow(run, "a long, b long").distinct())


def _groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``by`` columns in sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[c].to_numpy() for c in by]
        cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(bounds, bounds[1:]):
            now = tuple(c[a] for c in columns)
            if now != last and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield pa.Table.from_batches(held)


# ------------------------------------------------------------------ verification

def verify(docs: DataFrame, pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    Texts of a travel to their b. A b with many partners is handled in parts of about MEMBERS of them.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("parts"))
    members = pairs.join(parts, "b").select(
        F.col("a").alias("_id"), "b", F.pmod(F.xxhash64("a"), "parts").cast("int").alias("part"), F.lit(1).alias("role"))
    heads = parts.select(F.col("b").alias("_id"), "b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("role"))
    wanted = members.union(heads)
    texts = maybe_in(docs, wanted.select("_id")).join(wanted, F.col("doc_id") == F.col("_id")).select("b", "part", "role", "doc_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, heads = None, []
        for batch in batches:
            for part in slices(batch):
                keys, _, n = shingle_sets(part["text"], k)
                ends = np.cumsum(n)
                linked = []
                rows = zip(*(part[c].to_pylist() for c in ("b", "part", "role", "doc_id")))
                for (b, piece, role, a), start, end in zip(rows, ends - n, ends):
                    own = keys[start:end]
                    if (b, piece) != now:
                        now, heads = (b, piece), []
                    if role == 0:
                        heads.append(own.copy())
                        continue
                    for head in heads:
                        if not len(head) or not len(own):
                            continue
                        both = int((head[np.minimum(np.searchsorted(head, own), len(head) - 1)] == own).sum())
                        if 100 * both >= percent * (len(head) + len(own) - both):
                            linked.append((a, b))
                            break
                if linked:
                    a, b = zip(*linked)
                    yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (texts.repartition("b", "part").sortWithinPartitions("b", "part", "role")
            .mapInArrow(compare, "a long, b long").distinct())


# ------------------------------------------------------------------ join

def join_groups(docs: DataFrame, scratch: Scratch, k: int = 5, percent: int = 75) -> tuple[DataFrame, DataFrame]:
    """Sizes (doc_id, n) of all documents' sets, and (id, component_id) of the linked ones.

    ``docs`` needs doc_id and text; other columns are ignored. Texts without words, null ones included,
    link with nothing. Rows that share a doc_id are one document, which links wherever one of them does.
    Rows with a null doc_id keep their size and link with nothing. Both results live in ``scratch``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = scratch.keep(_profiles(docs, k), "profiles")
    late = _frequent(profiles)
    sets = profiles.where("block is null").select("doc_id", "n", "sig_a", "sig_b")
    known = docs.where("doc_id is not null")

    full = sets.where("n > 0 and doc_id is not null")
    copies = (full.join(full.groupBy("n", "sig_a", "sig_b").agg(F.min("doc_id").alias("b"), F.count("*").alias("rows")).where("rows > 1"),
                        ["n", "sig_a", "sig_b"]).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct())
    copies = scratch.keep(copies, "copies")

    grouped = _with_pivot(_first_shingles(known, late, k, percent))
    grouped = scratch.keep(grouped.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti"), "groups")
    close = f"doc_id <> pivot and 100 * least(n, pivot_n) >= {percent} * greatest(n, pivot_n)"
    starred = grouped.where(close).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    star = scratch.keep(verify(known, starred, k, percent), "star-links")

    label = star.union(star.select("b", "b")).groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("label"))
    labelled = grouped.join(label, "doc_id", "left").select("pivot", "doc_id", "n", F.coalesce("label", "doc_id").alias("label"))
    mixed = (labelled.groupBy("pivot").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("rows"))
             .where("low <> high").select("pivot", F.ceil(F.col("rows") / MEMBERS).cast("int").alias("parts")))
    open_rows = scratch.keep(labelled.join(mixed, "pivot"), "open")
    vectors = _count_vectors(maybe_in(known, open_rows.select("doc_id")), k)
    own = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    members = (open_rows.join(vectors, "doc_id").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("pivot", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("part"),
                       F.col("own").alias("side"), "doc_id", "label", "n", "counts"))
    rest = scratch.keep(_search_groups(members, percent), "tree-pairs")
    rest = scratch.keep(verify(known, rest, k, percent), "tree-links")
    return sets.select("doc_id", "n"), components(copies.union(star).union(rest), scratch)


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id, the smallest id reachable by links."""
    with Scratch(docs.sparkSession) as scratch:
        sizes, found = join_groups(docs, scratch, k, percent)
        return (sizes.join(found, sizes.doc_id == found.id, "left")
                .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
                .checkpoint())


def one_of_each(docs: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id.

    Texts that share a doc_id are documents of their own, so none is lost with another; of rows that share both one stays.
    Rows with a null doc_id all stay. Other columns may have any names.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    shared = (rows.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).count()
              .where("count > 1").select("_id").checkpoint())
    if not shared.isEmpty():
        several, single = split_by(rows, shared)
        own = F.xxhash64("doc_id", "row.text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)  # after all usual ids
        several = several.join(shared, F.col("doc_id") == F.col("_id"), "left").select(
            F.when(F.col("_id").isNull(), F.col("doc_id")).otherwise(own).alias("doc_id"), "row")
        rows = several.union(single)
    groups = near_duplicates(rows.select("doc_id", "row.text"), k, percent).where("doc_id is not null")
    losers = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_id")).distinct()
    repeated = groups.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id")
    touched, rest = split_by(rows, losers.union(repeated))
    left = touched.join(losers, F.col("doc_id") == F.col("_id"), "left_anti")
    kept = rest.union(left.where("doc_id is null")).union(left.where("doc_id is not null").dropDuplicates(["doc_id"]))
    return kept.select("row.*")
