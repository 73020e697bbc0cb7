"""Columns computed in Python over small slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from mercato.llm.words import slices


def with_computed(rows: DataFrame, name: str, kind: T.DataType, compute: Callable[..., list], *sources: str) -> DataFrame:
    """``rows`` with a column ``name``, replaced if it exists. ``compute`` gets the values of each source column as a list.

    The first source holds texts or bytes. Their lengths decide how many rows are taken at once, so that memory stays
    small whatever the batch size.
    """
    kept = rows.drop(name) if name not in sources else rows
    names = [c for c in kept.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, sources[0]):
                found = pa.array(compute(*(part[s].to_pylist() for s in sources)), to_arrow_type(kind))
                yield pa.record_batch([*(part[c] for c in names), found], [*names, name])

    return kept.mapInArrow(run, T.StructType([f for f in kept.schema if f.name != name] + [T.StructField(name, kind)]))
