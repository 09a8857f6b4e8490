"""Token ids of a corpus as ORC files, in document order.

Each file holds a range of document ids, with one row per document. ORC encodes the ids of a stripe as
runs of integers with few bits each. Row indexes and a Bloom filter on the document id let a reader
skip stripes that cannot hold the documents it asks for, and stripes can be read in parallel.

Texts are dealt out by document id before they are encoded, so that sampling the ranges and
shuffling costs no second encoding. A row knows its file's number and the ids before it in that file.
The start in the whole corpus is that plus the totals of the files before, a table with one row per file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from crewline.llm.texts import slices
from crewline.llm.tokens import token_encoder

STORED = pa.schema([("file_number", pa.int32()), ("file_start", pa.int64()), ("n_tokens", pa.int64()),
                    ("ids", pa.list_(pa.int32()))])


def write_token_files(documents: DataFrame, model: bytes, end_id: int, path: str, id_column: str = "doc_id",
                      text: str = "text", stripe_bytes: int = 16 << 20) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to the new folder ``path``.

    Null texts are empty and have the end token only. Null document ids come first. Rows with the
    same id stay apart and next to each other. Other columns are ignored.
    """
    carried = documents.select(id_column).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_encoder(model), np.array([end_id], "<u4").tobytes()
        file_number, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, 1):
                ids = [i + end for i in encoder.encode(part.column(1).to_pylist())]
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                ends = np.cumsum(sizes)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                lists = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(ids), file_number, np.int32)), pa.array(total + ends - sizes),
                     pa.array(sizes), lists], [id_column, *STORED.names])
                total += int(ends[-1])

    # The second key deals out an id that many rows share.
    ordered = (documents.select(id_column, F.col(text).alias("text to encode"))
               .repartitionByRange(F.col(id_column), F.xxhash64("text to encode")).sortWithinPartitions(id_column))
    (ordered.mapInArrow(run, StructType([*carried.fields, *from_arrow_schema(STORED).fields]))
     .write.option("orc.bloom.filter.columns", id_column).option("orc.create.index", "true")
     .option("orc.row.index.stride", "1000").option("orc.stripe.size", str(stripe_bytes)).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids of all documents before, and their ``ids``.

    A filter on the document id reaches the files' indexes.
    """
    rows = spark.read.orc(path)
    totals = rows.groupBy("file_number").agg(F.sum("n_tokens").alias("total")).orderBy("file_number").collect()
    ahead = np.cumsum([0, *(r["total"] for r in totals)])
    offsets = spark.createDataFrame([(r["file_number"], int(a)) for r, a in zip(totals, ahead)], "of_file int, ahead bigint")
    own = [c for c in rows.columns if c not in STORED.names]
    return (rows.join(F.broadcast(offsets), F.col("file_number") == F.col("of_file"))  # one row per file
            .select(*own, (F.col("ahead") + F.col("file_start")).alias("start"), "n_tokens", "ids"))


def checksums(tokens: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``ids_crc32`` of each row's ids as little-endian 32-bit integers, in place of the ids."""
    rows = tokens.select(id_column, "start", "n_tokens", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            values = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            at = lists.offsets.to_numpy().astype(np.int64) * 4
            found = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.int64())],
                                             [*batch.schema.names[:3], "ids_crc32"])

    return rows.mapInArrow(run, rows.drop("ids").schema.add("ids_crc32", "long"))
