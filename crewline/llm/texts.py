"""Running a Python function over the whole texts of a table, a few megabytes at a time.

Spark hands a task its rows in Arrow batches of many thousand rows. A few very long texts can make
such a batch large, so it is cut into slices of bounded text size before any text becomes a Python
string. A single text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive slices that hold about ``max_bytes`` of ``column`` each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    bucket = np.cumsum(sizes, dtype=np.int64) // max_bytes
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def bounded_sample(rows: DataFrame, most_rows: int, seed: int = 5) -> DataFrame:
    """All of ``rows``, or a random sample of up to ``most_rows`` if there are more.

    Each task draws its own share, so that no task gets more than the sample.
    """
    n = rows.count()
    return rows if n <= most_rows else rows.sample(fraction=0.95 * most_rows / n, seed=seed).limit(most_rows)


def sample_by_label(rows: DataFrame, label: str, most_rows: int, seed: int = 5) -> DataFrame:
    """All of ``rows``, or a random sample of up to ``most_rows`` that never lacks one of the two labels.

    Each label is drawn separately. The rarer one keeps all of its rows, or fills half of the sample.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    n = sum(sizes.values())
    if n <= most_rows:
        return rows
    share = F.lit(0.0)
    for value, size in sizes.items():
        room = max(most_rows // 2, most_rows - (n - size))
        share = F.when(F.col(label) == value, 1.0 if size <= room else 0.95 * room / size).otherwise(share)
    return rows.where(F.rand(seed) < share).limit(most_rows)


def measure_texts(rows: DataFrame, text: str | Column, carry: Sequence[str | Column], fields: pa.Schema,
                  measure: Callable[[list[str | None]], Sequence[Sequence]]) -> DataFrame:
    """The ``carry`` columns of ``rows`` with the ``fields`` that ``measure`` computes from its texts.

    ``measure`` gets a list of texts and returns one sequence of values per field. Other columns of
    ``rows`` are not read, whatever their names.
    """
    carried = rows.select(*carry).schema
    source = rows.select(*carry, (F.col(text) if isinstance(text, str) else text).alias("text to measure"))
    at = len(carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                found = measure(part.column(at).to_pylist())
                new = [pa.array(values, kind) for values, kind in zip(found, fields.types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:at], *new], [*part.schema.names[:at], *fields.names])

    return source.mapInArrow(run, StructType([*carried.fields, *from_arrow_schema(fields).fields]))


def keep_texts(rows: DataFrame, text: str, keep: Callable[[list[str | None]], Sequence[bool]]) -> DataFrame:
    """The rows whose text ``keep`` accepts, with every column as it was."""
    at = rows.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                yield part.filter(pa.array(keep(part.column(at).to_pylist()), pa.bool_()))

    return rows.mapInArrow(run, rows.schema)
