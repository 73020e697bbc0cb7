"""Text quality by nearest-neighbour voting in a latent-semantic space.

Terms are runs of three bytes, hashed to a fixed number of columns. The labelled
sample's weighted term matrix gives the latent directions and one vector per
labelled text. Every text is then compared with all labelled vectors, in blocks
of exact cosine products, and its nearest neighbours vote with their similarity.

The labelled sample is bounded (``per_class`` texts of each label), so the model
has a fixed size of a few megabytes whatever the corpus holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import map_texts, release_memory, text_bytes

TERMS = 2048
ROWS = 256  # texts whose terms are weighted at once while learning


@dataclass
class NeighbourModel:
    """Term weights, latent directions, and the labelled texts' unit vectors with their labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_damped(counts, self.weights) @ self.directions)

    def vote(self, counts: np.ndarray, sharpness: int = 8) -> np.ndarray:
        """Share of similarity that the nearest labelled texts give to label 1; the prior where nothing is similar."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        likeness = self.embed(counts) @ self.vectors.T
        k = min(self.neighbours, likeness.shape[1])
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(likeness, near, 1), 0) ** sharpness
        total = weight.sum(1)
        return np.where(total > 0, (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-30), self.prior)


def _damped(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts, dtype=np.float32) * weights)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def term_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed three-byte run stands in each text."""
    raw, at = text_bytes(texts)
    n = len(at) - 1
    if len(raw) < 3:
        return np.zeros((n, TERMS), np.float32)
    wide = raw.astype(np.uint32)
    runs = (wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(21)
    owner = np.repeat(np.arange(n), np.diff(at))
    inside = owner[:-2] == owner[2:]
    cells = owner[:-2][inside] * TERMS + runs[inside]
    return np.bincount(cells, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 2000,
        dimensions: int = 64, neighbours: int = 15) -> NeighbourModel:
    """Learn from at most ``per_class`` texts of each label, chosen by a hash of their id.

    ``docs`` needs doc_id and text, ``labels`` doc_id and ``label`` (0 or 1). Rows with a null id or
    label are left out, and so are ids labelled both ways. Without any labelled text, every score is 0.5.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.min(label).alias("low"), F.max(label).alias("_label"))
             .where("low = _label").select(F.col("doc_id").alias("_id"), "_label"))
    order = (F.xxhash64("_id"), F.col("_id"))
    chosen = known.where("_label = 0").orderBy(*order).limit(per_class).union(
        known.where("_label = 1").orderBy(*order).limit(per_class))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "_label")

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.minimum(term_counts(part["text"]), 65535).astype(np.uint16)
        return pa.record_batch([part["doc_id"].cast(pa.int64()), part["_label"].cast(pa.int32()),
                                pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "label", "counts"])

    rows = map_texts(sample, count, "doc_id long, label int, counts binary").toArrow()
    if not rows.num_rows:
        none = np.zeros((0, dimensions), np.float32)
        return NeighbourModel(np.ones(TERMS, np.float32), np.zeros((TERMS, dimensions), np.float32), none, np.zeros(0), neighbours, 0.5)
    rows = rows.sort_by([("doc_id", "ascending"), ("counts", "ascending")])
    counts = np.empty((rows.num_rows, TERMS), np.uint16)
    for i, found in enumerate(rows["counts"]):
        counts[i] = np.frombuffer(found.as_buffer(), np.uint16)
    y = rows["label"].to_numpy().astype(np.float64)
    del rows
    return _learn(counts, y, dimensions, neighbours)


def _learn(counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int) -> NeighbourModel:
    """The model of labelled texts with these term counts.

    The search for directions takes the most memory, so their weighted terms are not held meanwhile.
    """
    weights = np.log((1 + len(labels)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + np.float32(0.1)

    def weighted() -> np.ndarray:
        matrix = np.empty(counts.shape, np.float32)
        for at in range(0, len(counts), ROWS):
            matrix[at : at + ROWS] = _damped(counts[at : at + ROWS], weights)
        return matrix

    matrix = weighted()
    products = matrix.T @ matrix
    del matrix
    release_memory()
    directions = np.ascontiguousarray(np.linalg.eigh(products)[1][:, ::-1][:, :dimensions], np.float32)
    del products
    model = NeighbourModel(weights, directions, _unit(weighted() @ directions), labels, neighbours, 0.5)
    release_memory()
    return model


def score(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``docs`` with a ``score`` column from 0 to 1, higher where label 1 is likelier.

    Every row stays, repeated ones too. Null and empty texts, and texts like no labelled one, score 0.5.
    A column of ``docs`` named score is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def vote(part: pa.RecordBatch) -> pa.RecordBatch:
        votes = shared.value.vote(term_counts(part["text"])).astype(np.float64)
        return pa.record_batch([*part.columns, pa.array(votes)], [*part.schema.names, "score"])

    fields = [*docs.schema.fields]
    schema = type(docs.schema)(fields).add("score", "double")
    return map_texts(docs, vote, schema)
