"""Word language model of order three with interpolated modified Kneser-Ney smoothing, counted in Spark.

The model is a folder of sorted hash arrays in the folder that all executors share. Workers map them into memory and
look n-grams up by binary search, so a worker holds only the pages that it reads. Arrays are kept short: of a hash only the
bits that tell an n-gram from the others near it are stored, and of most counts one byte.

Tasks count the word triples of their texts first and send sorted arrays, not rows, dealt out by the middle word. So all
triples that share their first or their last two words meet. Those of a very frequent middle word are dealt out by the last
two words, and the totals of their first two are summed afterwards. The triples are counted and stored in PASSES parts, each
with its own pass over the texts, as what is shuffled for one part is deleted before the next. Triples count by how often they were seen, pairs by how
many different words stand before them, and words by how many different words they follow.
A text ends with an end token, which counts as a word; its first word follows two marks for the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.scratch import Scratch
from mercato.llm.words import map_texts, mix, slices, words

#: Of a word: its count, after how many different words it stands, and as a pair's first word the sum of its pairs' counts and its pairs with a count of one, two and more.
TOTALS = ["count", "preceded", "tokens", "once", "twice", "more"]
SUMS = TOTALS[2:]
START, END = np.uint64(1), np.uint64(2)
HELD_WORDS = 2_000_000
OUTER_BYTES = 5
PASSES = 2
SCORED_BYTES = 1 << 20  # of texts scored at once: every shard is searched once for all of them
FREQUENT = 200  # a middle word with more than one in so many of all tokens is dealt out together with the last


def triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The two tokens before each token and the token, for all texts in a row, and each text's number of tokens."""
    found = words(texts)
    counts = np.diff(found.first) + 1
    ends = np.cumsum(counts)
    word = np.full(int(ends[-1]) if len(ends) else 0, END)
    inner = np.ones(len(word), bool)
    inner[ends - 1] = False
    word[inner] = found.hashes
    before = np.roll(word, 1)
    before[ends - counts] = START
    first = np.roll(before, 1)
    first[ends - counts] = START
    return first, before, word, counts


def _order(keys: np.ndarray) -> np.ndarray:
    """The stable order of 64-bit keys.

    Their high bits are sorted with their places in the low ones, which is several times faster than to sort places by
    keys. Keys that differ in the low bits only can come out wrong, and then they are sorted the usual way.
    """
    if not len(keys):
        return np.zeros(0, np.int64)
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    high = (keys << np.uint64(64 - max(int(keys.max()).bit_length(), 1))) & ~low
    order = (np.sort(high | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    found = keys[order]
    return np.argsort(keys, kind="stable") if (found[1:] < found[:-1]).any() else order


def _by_shard(shard: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, with the places of its rows."""
    order = np.argsort(shard.astype(np.uint16) if shards <= 1 << 16 else shard, kind="stable")  # short numbers sort faster
    ends = np.cumsum(np.bincount(shard, minlength=shards))
    for s in np.flatnonzero(np.diff(ends, prepend=0)):
        yield int(s), order[ends[s - 1] if s else 0 : ends[s]]


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of each value over them."""
    order = _order(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _join(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _outer(word: np.ndarray) -> np.ndarray:
    """The OUTER_BYTES of a triple's first word that tell it from others before the same two words."""
    return word & np.uint64((1 << 8 * OUTER_BYTES) - 1)


# ------------------------------------------------------------------ files

def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _save(folder: str, name: str, array: np.ndarray, attempt: int) -> None:
    """Write an array under its name in one step, so that a task that runs again replaces it whole."""
    system, path = _store(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/.{name}-{attempt}") as out:
        out.write(np.ascontiguousarray(array).tobytes())
    system.move(f"{path}/.{name}-{attempt}", f"{path}/{name}")


def _save_keys(folder: str, name: str, keys: np.ndarray, attempt: int) -> None:
    """Write sorted 64-bit keys in about four bytes each.

    They are dealt into slots of some 16 by their highest bits, and the 32 bits after those are stored, after the number of
    bits and the slots' bounds. So one in 2^27 unknown keys is taken for a known one, however many there are.
    """
    bits = max(len(keys).bit_length() - 5, 0)
    slot, rest = _split_key(keys, bits)
    bounds = np.searchsorted(slot, np.arange(2**bits + 1, dtype=np.uint64))
    _save(folder, name, np.concatenate([np.asarray(x, np.uint32) for x in ([bits], bounds, rest)]), attempt)


def _split_key(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    high = keys >> np.uint64(32 - bits)
    return high >> np.uint64(32), high & np.uint64(0xFFFFFFFF)


def _find_keys(folder: str, name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` are among the saved ones, and the places of those."""
    saved = _load(folder, name, "u4")
    if not len(saved):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits = int(saved[0])
    bounds, rests = saved[1 : 2**bits + 2], saved[2**bits + 2 :]
    slot, rest = _split_key(keys, bits)
    slot = slot.astype(np.int64)
    low, end = bounds[slot].astype(np.int64), bounds[slot + 1].astype(np.int64)
    last, high = max(len(rests) - 1, 0), end
    for _ in range(int((end - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        after = (rests[np.minimum(middle, last)] < rest) & (low < high)
        low, high = np.where(after, middle + 1, low), np.where(after, high, middle)
    here = np.flatnonzero(low < end)
    here = here[rests[low[here]] == rest[here]]
    return here, low[here]


def _save_numbers(folder: str, name: str, numbers: np.ndarray, attempt: int) -> None:
    """Write numbers in one byte each; those of 255 or more follow in a file of their own, with their places."""
    flat = numbers.reshape(-1)
    large = np.flatnonzero(flat >= 255)
    _save(folder, name, np.minimum(flat, 255).astype(np.uint8), attempt)
    _save(folder, f"{name}-large", np.stack([large, flat[large]]).astype(np.int64), attempt)


def _numbers(folder: str, name: str, at: np.ndarray) -> np.ndarray:
    found = _load(folder, name, "u1")[at].astype(np.int64)
    large = found == 255
    if large.any():
        places, values = _load(folder, f"{name}-large", "i8").reshape(2, -1)
        found[large] = values[np.searchsorted(places, at[large])]
    return found


@lru_cache(maxsize=100_000)
def _load(folder: str, name: str, kind: str) -> np.ndarray:
    """The array mapped into memory where the folder can be, else read; empty without a file."""
    system, path = _store(folder)
    if not system.get_file_info(f"{path}/{name}").size:  # a shard without any rows has no file
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.asarray(np.memmap(f"{path}/{name}", kind, "r"))
    with system.open_input_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read_buffer(), kind)


# ------------------------------------------------------------------ counting

def _count_words(docs: DataFrame) -> DataFrame:
    """(word, count) over all texts; every task sends each of its words once per HELD_WORDS tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in (p for b in batches for p in slices(b)):
            word = triples(part["text"])[2]
            held.append(_sums(word, np.ones(len(word), np.int64)))
            size += len(held[-1][0])
            if size > HELD_WORDS:
                yield out(held)
                held, size = [], 0
        if held:
            yield out(held)

    def out(held: list) -> pa.RecordBatch:
        word, count = _sums(*(np.concatenate(x) for x in zip(*held)))
        return pa.record_batch([pa.array(word.view(np.int64)), pa.array(count)], ["word", "count"])

    return docs.mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _count_triples(docs: DataFrame, shards: int, frequent: np.ndarray, turn: int) -> DataFrame:
    """(shard, ...): sorted arrays of the triples that a task has counted, as bytes; only of every PASSES-th shard from ``turn``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in (p for b in batches for p in slices(b)):
            found = triples(part["text"])[:3]
            own = np.flatnonzero(shard_of(*found[1:], shards, frequent) % PASSES == turn)
            held.append([x[own] for x in found])
            size += len(held[-1][0])
            if size > HELD_WORDS:
                yield from out(held)
                held, size = [], 0
        if held:
            yield from out(held)

    def out(held: list) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(x) for x in zip(*held)]
        held.clear()
        first, before, word, count = _distinct(*columns, np.ones(len(columns[0]), np.uint32))
        for s, own in _by_shard(shard_of(before, word, shards, frequent), shards):
            # the last two words once, with the number of their triples
            b, w = before[own], word[own]
            heads = _changes(b, w)
            outer = first[own].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :OUTER_BYTES]
            yield pa.record_batch([pa.array([s], pa.int32()), *(pa.array([x], pa.binary()) for x in (
                b[heads].tobytes(), w[heads].tobytes(), _small(np.diff(heads, append=len(own))), outer.tobytes(), _small(count[own])))],
                                  ["shard", "befores", "words", "sizes", "firsts", "counts"])

    return docs.mapInArrow(run, "shard int, befores binary, words binary, sizes binary, firsts binary, counts binary")


def _small(counts: np.ndarray) -> bytes:
    """One byte for each count, then four for each of 255 or more."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.uint32).tobytes()


def _unsmall(raw: bytes, n: int) -> np.ndarray:
    """The ``n`` counts in the bytes that :func:`_small` made."""
    found = np.frombuffer(raw, np.uint8, n).astype(np.uint32)
    found[found == 255] = np.frombuffer(raw, np.uint32, offset=n)
    return found


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Places where a row of sorted columns differs from the one before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for x in columns:
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def _distinct(first: np.ndarray, before: np.ndarray, word: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct triples, sorted by middle, last and first word, and their summed counts."""
    order = _order(first)
    for column in (word, before):
        order = order[_order(column[order])]
    first, before, word = first[order], before[order], word[order]
    new = _changes(before, word, first)
    return first[new], before[new], word[new], np.add.reduceat(count[order], new)


def shard_of(before: np.ndarray, word: np.ndarray, shards: int, frequent: np.ndarray) -> np.ndarray:
    key = np.where(np.isin(before, frequent), _join(before, word), before)
    return (mix(key) % np.uint64(shards)).astype(np.int32)


def _write_shards(counted: DataFrame, folder: str, frequent: np.ndarray) -> DataFrame:
    """Store every shard's triples and pairs; returns partial sums by kind.

    Kind 0 is of pairs' first words and 3 of triples' first two words, if the second is frequent: the sum of the counts,
    and how many are one, two and more. Kind 1 has the number of pairs of each last word. Kinds 2 and 4 have how many
    triples and pairs have a count of 1 to 4.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard and held:
                    yield from out(shard, held)
                    held = []
                shard = row["shard"]
                before, word = (np.frombuffer(row[n], np.uint64) for n in ("befores", "words"))
                outer = np.frombuffer(row["firsts"], np.uint8).reshape(-1, OUTER_BYTES)
                first = np.pad(outer, ((0, 0), (0, 8 - OUTER_BYTES))).view("<u8").reshape(-1)
                sizes = _unsmall(row["sizes"], len(before))
                held.append((first, np.repeat(before, sizes), np.repeat(word, sizes), _unsmall(row["counts"], len(first))))
        if held:
            yield from out(shard, held)

    def out(shard: int, held: list) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(x) for x in zip(*held)]
        held.clear()
        first, before, word, count = _distinct(*columns)
        del columns
        attempt = TaskContext.get().taskAttemptId()

        def save(name: str, key: np.ndarray, count: np.ndarray) -> None:
            order = _order(key)
            _save_keys(folder, f"{name}-{shard}", key[order], attempt)
            _save_numbers(folder, f"{name}-totals-{shard}", count[order], attempt)

        save("triples", _join(first, _join(before, word)), count)
        yield classes(2, count)
        often = np.isin(before, frequent)
        yield table(3, *_sums(_join(first[often], before[often]), *spread(count[often])))
        heads, *sums = _sums(_join(first[~often], before[~often]), *spread(count[~often]))
        several = sums[0] > 1
        _save_keys(folder, f"heads-{shard}", heads[several], attempt)
        _save_numbers(folder, f"heads-totals-{shard}", np.stack([x[several] for x in sums], 1), attempt)

        new = _changes(before, word)
        before, word, count = before[new], word[new], np.diff(new, append=len(before))
        save("pairs", _join(before, word), count)
        yield classes(4, count)
        yield table(0, *_sums(before, *spread(count)))
        tails, n = _sums(word, np.ones(len(word), np.int64))
        yield table(1, tails, n, *[np.zeros(len(n), np.int64)] * 3)

    def spread(count: np.ndarray) -> list[np.ndarray]:
        return [x.astype(np.int64) for x in (count, count == 1, count == 2, count > 2)]

    def classes(kind: int, count: np.ndarray) -> pa.RecordBatch:
        return table(kind, np.arange(1, 5, dtype=np.uint64), np.bincount(np.minimum(count, 5), minlength=6)[1:5], *[np.zeros(4, np.int64)] * 3)

    def table(kind: int, key: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.full(len(key), kind, np.int32)), pa.array(key.view(np.int64)), *map(pa.array, values)],
                               ["kind", "key", *SUMS])

    return (counted.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(run, "kind int, key long, tokens long, once long, twice long, more long"))


def _write_arrays(rows: DataFrame, folder: str, shards: int, name: str, columns: list[str]) -> DataFrame:
    """Store ``columns`` by key, and return how many keys each task saw with 1 to 4, and with more, in the second column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            shard = batch["shard"].to_numpy()
            for s in np.unique(shard):
                held.setdefault(int(s), []).append(batch.filter(pa.array(shard == s)))
        for s, parts in held.items():
            own = pa.Table.from_batches(parts)
            key = own["key"].to_numpy().view(np.uint64)
            order = np.argsort(key)
            attempt = TaskContext.get().taskAttemptId()
            _save_keys(folder, f"{name}-{s}", key[order], attempt)
            _save_numbers(folder, f"{name}-totals-{s}", np.stack([own[n].to_numpy()[order] for n in columns], 1), attempt)
            seen = np.bincount(np.minimum(own[columns[1]].to_numpy(), 5), minlength=6)[1:]
            yield pa.record_batch([pa.array([1, 2, 3, 4, 5]), pa.array(seen)], ["preceded", "words"])

    return (rows.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")).repartition("shard")
            .mapInArrow(run, "preceded long, words long"))


def discounts(seen: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, given how many n-grams were seen 1 to 4 times."""
    n = np.maximum(seen.astype(float), 0)
    y = n[0] / max(n[0] + 2 * n[1], 1)
    off = [i - (i + 1) * y * n[i] / n[i - 1] if n[i - 1] else i / 2 for i in (1, 2, 3)]
    return np.array([0, *(min(max(d, 0.1), i) for i, d in enumerate(off, 1))])


@dataclass
class Model:
    """Where the arrays are, and the sums over all training texts that smoothing needs."""

    folder: str
    shards: int
    frequent: np.ndarray
    tokens: int
    kinds: int
    pairs: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float  # what the discounts leave for all words alike

    def totals(self, word: np.ndarray) -> np.ndarray:
        """TOTALS of each word, zeros for unknown ones."""
        found = np.zeros((len(word), len(TOTALS)), np.int64)
        self._fill(found, "words", word, word.view(np.int64) % self.shards)
        return found

    def heads(self, first: np.ndarray, before: np.ndarray, known: np.ndarray) -> np.ndarray:
        """SUMS over the triples that start with two words. Only those of several tokens are stored; other ``known`` pairs have one."""
        found = np.zeros((len(first), len(SUMS)), np.int64)
        start = (first == START) & (before == START) & (self.tokens > 0)
        found[(start | known) & (before != END), :2] = 1
        key, often = _join(_outer(first), before), np.isin(before, self.frequent)
        for name, own in (("joint", np.flatnonzero(often)), ("heads", np.flatnonzero(~often))):
            part = found[own]
            shard = key[own].view(np.int64) % self.shards if name == "joint" else shard_of(before[own], before[own], self.shards, self.frequent)
            self._fill(part, name, key[own], shard)
            found[own] = part
        return found

    def counts(self, name: str, key: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Counts of the triples or pairs with these keys, which end with ``before`` and ``word``."""
        found = np.zeros((len(key), 1), np.int64)
        self._fill(found, name, key, shard_of(before, word, self.shards, self.frequent))
        return found[:, 0]

    def _fill(self, found: np.ndarray, name: str, key: np.ndarray, shard: np.ndarray) -> None:
        """Set the rows of ``found`` whose keys are in their shard's array."""
        width = found.shape[1]
        for s, own in _by_shard(shard, self.shards):
            here, at = _find_keys(self.folder, f"{name}-{s}", key[own])
            found[own[here]] = _numbers(self.folder, f"{name}-totals-{s}", at[:, None] * width + np.arange(width))

    def log10(self, first: np.ndarray, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's probability after the two before it, and how often training has the token."""
        kinds, each = np.unique(np.concatenate([before, word]), return_inverse=True)
        totals = self.totals(kinds)
        head, own = totals[each[: len(before)]], totals[each[len(before) :]]
        preceded = own[:, 1]
        chance = (np.maximum(preceded - self.word_discounts[np.minimum(preceded, 3)], 0) + self.spare / (self.kinds + 1)) / max(self.pairs, 1)
        pair = _join(before, word)
        pairs = self.counts("pairs", pair, before, word)
        # in running text a token's first two words are the pair of the token before it
        known = np.append(False, pairs[:-1] > 0)[: len(pairs)]
        other = np.flatnonzero(np.append(True, (first[1:] != before[:-1]) | (before[1:] != word[:-1]))[: len(pairs)])
        known[other] = self.counts("pairs", _join(first[other], before[other]), first[other], before[other]) > 0
        triple = self.counts("triples", _join(_outer(first), pair), before, word)
        for count, sums, off in ((pairs, head[:, 2:], self.pair_discounts), (triple, self.heads(first, before, known), self.triple_discounts)):
            high = np.maximum(count - off[np.minimum(count, 3)], 0) + sums[:, 1:] @ off[1:] * chance
            chance = np.where(sums[:, 0] > 0, high / np.maximum(sums[:, 0], 1), chance)
        return np.log10(chance), own[:, 0]


def train(docs: DataFrame, scratch: Scratch) -> Model:
    """Count the texts of ``docs`` and store the model in ``scratch``, where it lasts as long as that."""
    docs = docs.select("text")
    vocabulary = scratch.keep(_count_words(docs), "word-counts", free=True)
    tokens, kinds = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # at most FREQUENT words can pass this
    frequent = [r.word for r in vocabulary.where(F.col("count") > tokens / FREQUENT).select("word").collect()]
    frequent = np.append(np.array(frequent, np.int64).view(np.uint64), START)
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), tokens // HELD_WORDS + 1)
    folder = f"{scratch.folder}/model"
    parts = [scratch.keep(_write_shards(_count_triples(docs, shards, frequent, turn), folder, frequent), f"pair-sums-{turn}", free=True)
             for turn in range(PASSES)]
    sums = reduce(DataFrame.union, parts)
    seen = {(r.kind, r.key): r.n for r in sums.where("kind in (2, 4)").groupBy("kind", "key").agg(F.sum("tokens").alias("n")).collect()}
    joint = sums.where("kind = 3").groupBy("key").agg(*(F.sum(n).alias(n) for n in SUMS)).where("tokens > 1")
    _write_arrays(joint, folder, shards, "joint", SUMS).agg(F.sum("words")).collect()
    zero = F.lit(0).cast("long")
    rows = vocabulary.select(F.col("word").alias("key"), "count", *(zero.alias(n) for n in TOTALS[1:]))
    rows = rows.union(sums.where("kind = 0").select("key", zero, zero, "tokens", "once", "twice", "more"))
    rows = rows.union(sums.where("kind = 1").select("key", zero, "tokens", zero, zero, zero, zero))
    preceded = _write_arrays(rows.groupBy("key").agg(*(F.sum(n).alias(n) for n in TOTALS)), folder, shards, "words", TOTALS)
    classes = {r.preceded: r.n for r in preceded.groupBy("preceded").agg(F.sum("words").alias("n")).collect()}
    classes = np.array([classes.get(i, 0) for i in range(1, 6)])
    off = discounts(classes[:4])
    n_pairs = sums.where("kind = 1").agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    return Model(folder, shards, frequent, tokens, kinds, n_pairs,
                 *(discounts(np.array([seen.get((kind, i), 0) for i in range(1, 5)])) for kind in (2, 4)), off,
                 float(off[1] * classes[0] + off[2] * classes[1] + off[3] * classes[2:].sum()) or 1.0)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, base_score and score, both log10 probabilities of the whole text.

    The base is the tokens' own frequency with 0.1 added to every count. Null and empty texts are the end token alone.
    """
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        *tokens, n = triples(part["text"])
        own, count = model.log10(*tokens)
        base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.kinds + 1)))
        first = np.cumsum(n) - n
        sums = (np.add.reduceat(x, first) for x in ((count > 0).astype(np.int64), base, own))
        return pa.record_batch([part["doc_id"], pa.array(n), *map(pa.array, sums)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                     "doc_id long, n_tokens long, n_known long, base_score double, score double", SCORED_BYTES)
