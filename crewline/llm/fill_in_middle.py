"""Fill-in-the-middle texts for training, as piece tables.

A model learns to fill gaps from texts whose middle is moved to the end. No text is copied to do that:
a document is a row of pieces, each a stretch of one of two unchanging buffers, the document's text and
the three sentinels. Cutting splits a piece, an arrangement permutes them, and the inverse permutation
gives the text back. Checksums and training texts are read off the pieces in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from crewline.llm.texts import slices

#: The sentinels before a text's prefix, middle and suffix, and all three as one buffer.
MARKS = (b"<P>", b"<M>", b"<S>")
SENTINELS = b"".join(MARKS)
#: The order in which each form shows a text's prefix (0), middle (1) and suffix (2).
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Bytes of a long text that are searched at a time.
BLOCK = 1 << 20


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of the text, or else of the sentinels."""

    of_text: bool
    start: int
    end: int


def cut(pieces: Sequence[Piece], at: int) -> list[Piece]:
    """``pieces`` with the last one split at byte ``at``."""
    *before, last = pieces
    return [*before, last._replace(end=at), last._replace(start=at)]


def arrange(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    return [p for i in FORMS[form] for p in (Piece(False, 3 * i, 3 * i + 3), parts[i])]


def restore(pieces: Sequence[Piece], form: str) -> list[Piece]:
    """The inverse of ``arrange``: the pieces of the text alone, in their own order."""
    parts = [p for p in pieces if p.of_text]
    return [parts[i] for i in np.argsort(FORMS[form])] if form in FORMS else parts


def restore_text(text: str, form: str) -> str:
    """The original of a training text."""
    if form not in FORMS:
        return text
    parts = re.split(b"|".join(MARKS).decode(), text)[1:]
    return "".join(parts[i] for i in np.argsort(FORMS[form]))


def read(pieces: Sequence[Piece], text: memoryview) -> Iterator[memoryview]:
    """The bytes that the pieces stand for, one piece after the other, without a copy."""
    for p in pieces:
        yield (text if p.of_text else memoryview(SENTINELS))[p.start:p.end]


def checksum(pieces: Sequence[Piece], text: memoryview) -> str:
    """SHA-256 of what the pieces stand for."""
    digest = hashlib.sha256()
    for stretch in read(pieces, text):
        digest.update(stretch)
    return digest.hexdigest()


def unit_starts(text: np.ndarray) -> np.ndarray:
    """Whether a unit starts at each byte of UTF-8: a run of letters A-Z and a-z, or any other code point."""
    letter = ((text | 32) - np.uint8(97)) < 26
    starts = (text & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def unit_place(starts: np.ndarray, unit: int) -> int:
    """The byte at which a unit starts, or the text's end if there are only ``unit`` units."""
    for block in range(0, len(starts), BLOCK):
        inside = int(np.count_nonzero(starts[block:block + BLOCK]))
        if unit < inside:
            return block + int(np.flatnonzero(starts[block:block + BLOCK])[unit])
        unit -= inside
    return len(starts)


def infilled(content: memoryview, draws: Sequence[int], plain: int, suffix_first: int) -> tuple:
    """A text's number of units, its form and pieces, and the code points in its prefix and middle."""
    text = np.frombuffer(content, np.uint8)
    starts = unit_starts(text)
    n, pieces = int(np.count_nonzero(starts)), [Piece(True, 0, len(text))]
    if not n or draws[2] % 100 >= 100 - plain or re.search(b"|".join(MARKS), content):
        return n, "plain", pieces, None, None
    for unit in sorted(d % (n + 1) for d in draws[:2]):
        pieces = cut(pieces, unit_place(starts, unit))
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    sizes = [int(np.count_nonzero((text[p.start:p.end] & 0xC0) != 0x80)) for p in pieces[:2]]
    return n, form, arrange(pieces, form), *sizes


def fill_in_middle(documents: DataFrame, carry: Sequence[str | Column] = ("doc_id",), id_column: str = "doc_id", text: str = "text",
                   seed: int = 1, plain: int = 10, suffix_first: int = 20, with_text: bool = True) -> DataFrame:
    """Each document as a training text whose middle comes last, with the pieces that it is made of.

    The ``carry`` columns are followed by ``n_units``, ``form``, ``pieces`` (byte offsets), ``prefix_chars``,
    ``middle_chars``, the ``sha256`` of the training text and ``restored_sha256``, that of the text restored from
    its pieces; ``with_text`` adds the ``training_text`` itself.

    Where a text is cut depends only on its id and ``seed``; a null id counts as an empty one, so repeated rows
    are cut alike. ``plain`` percent of the texts stay as they are, and so do empty ones, null ones, which count
    as empty, and those that hold a sentinel. ``suffix_first`` percent of the others begin with the suffix.
    """
    carried = documents.select(*carry).schema
    source = documents.select(*carry, F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id to draw from"),
                              F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text to cut"))
    piece = pa.struct([("of_text", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())])
    fields = [("n_units", pa.int64()), ("form", pa.string()), ("pieces", pa.list_(piece)), ("prefix_chars", pa.int64()),
              ("middle_chars", pa.int64()), ("sha256", pa.string()), ("restored_sha256", pa.string())]
    schema = pa.schema(fields + [("training_text", pa.binary())] * with_text)
    at = len(carried)

    def row(document: str, content: memoryview) -> tuple:
        digits = hashlib.sha256(f"{seed}:{document}".encode()).hexdigest()
        n, form, pieces, *sizes = infilled(content, [int(digits[i:i + 8], 16) for i in (0, 8, 16, 24)], plain, suffix_first)
        found = (n, form, [p._asdict() for p in pieces], *sizes, checksum(pieces, content), checksum(restore(pieces, form), content))
        return (*found, b"".join(read(pieces, content))) if with_text else found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at + 1):
                rows = [row(i.as_py(), memoryview(t.as_buffer())) for i, t in zip(part.column(at), part.column(at + 1), strict=True)]
                new = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), schema.types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:at], *new], [*part.schema.names[:at], *schema.names])

    found = source.mapInArrow(run, StructType([*carried.fields, *from_arrow_schema(schema).fields]))
    return found.withColumn("training_text", F.col("training_text").cast("string")) if with_text else found
