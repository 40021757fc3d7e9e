"""Running a Python function over the values of a column, batch by batch.

Spark sends a column to Python as Arrow arrays and gets a struct column back;
the other columns stay in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Table ``table`` of the Parquet folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def per_value(column: Column, fields: str, start: Callable[[], Callable]) -> Column:
    """A struct column with ``fields`` (as DDL), computed from each value of ``column``.

    ``start`` runs once in every task, for models and tables, and returns the
    function from one value (bytes for text, None for null) to a tuple of fields.
    """
    schema = StructType.fromDDL(fields)
    kinds = [pa.field(f.name, to_arrow_type(f.dataType)) for f in schema.fields]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start()
        for batch in batches:
            made = [function(value.as_py()) for value in batch]
            columns = list(zip(*made, strict=True)) or [()] * len(kinds)
            yield pa.StructArray.from_arrays(
                [pa.array(c, type=k.type) for c, k in zip(columns, kinds, strict=True)], fields=kinds
            )

    # Marked as not deterministic so that the optimizer never runs it twice for
    # a row, once for a filter and once for the result.
    return F.arrow_udf(run, schema).asNondeterministic()(column)


def utf8(column: str) -> Column:
    """The text of ``column`` as UTF-8 bytes."""
    return F.col(column).cast("binary")


def row_hash(documents: DataFrame) -> Column:
    """A hash of all columns; equal rows have equal hashes.

    Spark's hash passes over nulls, so which columns are null is hashed as well."""
    columns = [F.col(f"`{c}`") for c in documents.columns]
    return F.xxhash64(*columns, *(c.isNull() for c in columns))


BLANK, BREAK = 1, 2


def word_kinds(blanks: bytes, breaks: bytes) -> np.ndarray:
    """For each byte, whether it stands between words (``BLANK``), also ends a piece of
    text (``BREAK``), or belongs to a word (0)."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(blanks)] = BLANK
    kinds[list(breaks)] = BREAK
    return kinds


@dataclass
class Words:
    """The words of a text in order: the ``number`` of each in ``names``, the ``piece``
    it is in, and where it begins and ends."""

    names: pa.Array
    number: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @staticmethod
    def of(text: bytes, kinds: np.ndarray) -> Words:
        text = text.lower()  # of bytes: only A-Z change
        kind = np.take(kinds, np.frombuffer(text, np.uint8))
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False)).astype(np.int32)
        # Arrow sees words and the gaps between them in turn, without copying the text.
        parts = max(len(edges) - 1, 0)
        both = pa.Array.from_buffers(pa.binary(), parts, [None, pa.py_buffer(edges), pa.py_buffer(text)]).dictionary_encode()
        start, end = edges[::2], edges[1::2]
        piece = np.cumsum(kind == BREAK, dtype=np.int32)[start]
        return Words(both.dictionary, both.indices.to_numpy()[::2], piece, start, end)


def cut_at_breaks(text: bytes, kinds: np.ndarray, size: int) -> Iterator[bytes]:
    """``text`` in parts of ``size`` bytes or a little more, each cut before a break."""
    end = re.compile(b"[" + re.escape(bytes(np.flatnonzero(kinds == BREAK).tolist())) + b"]")
    start = 0
    while start + size < len(text) and (found := end.search(text, start + size)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]
