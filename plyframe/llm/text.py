"""Small helpers that the text operators share."""

from __future__ import annotations

import ctypes
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

@cache
def char_range(*kinds: str) -> str:
    """The inside of a regular-expression class with all characters whose Unicode category begins
    with one of ``kinds``, so ``char_range("L")`` matches what other engines write as ``\\p{L}``."""
    ranges, start = [], None
    for code in range(sys.maxunicode + 2):
        inside = code <= sys.maxunicode and unicodedata.category(chr(code)).startswith(kinds)
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            ranges.append(f"{re.escape(chr(start))}-{re.escape(chr(code - 1))}")
            start = None
    return "".join(ranges)


# What the last task of this worker process has built: its key and the object.
_kept: list = [None, None]


def kept(key: tuple, make: Callable[[], object]) -> object:
    """The object that ``make`` builds for ``key``, with all that it remembers, for later tasks of the
    same worker process. Only the latest is kept, so a process that serves several operators in turn
    never holds the caches of more than one."""
    if _kept[0] != key:
        free_memory()
        _kept[:] = key, make()
    return _kept[1]


def free_memory() -> None:
    """Drop what earlier tasks of this worker process kept, and return freed memory to the system, which
    Arrow's pool and the C library otherwise hold on to. Tasks that use no ``kept`` object begin with it."""
    _kept[:] = None, None
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_rows(
    frame: DataFrame, inputs: list[str], schema: str, rows: Callable[[], Callable[..., tuple]], passed: list[str]
) -> DataFrame:
    """The columns ``passed`` and those of ``schema``, made by a function of the ``inputs`` of one row.

    ``rows`` is called once per task and returns the function, so that caches live as long as the
    task. A new column takes the place of a passed one of the same name.
    """
    new = StructType.fromDDL(schema)
    kept = [c for c in passed if c not in new.names]
    types = list(to_arrow_schema(new).types)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = rows()
        for batch in batches:
            out = [row(*(x.as_py() for x in values)) for values in zip(*(batch.column(c) for c in inputs))]
            made = [pa.array([x[i] for x in out], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], names=[*kept, *new.names])

    picked = frame.select(*dict.fromkeys([*inputs, *kept]))
    return picked.mapInArrow(run, StructType([*(frame.schema[c] for c in kept), *new.fields]))


def map_texts(
    docs: DataFrame, schema: str, rows: Callable[[], Callable[[str | None], tuple]], id_col: str, text_col: str
) -> DataFrame:
    """``doc_id`` and the columns of ``schema``, made from the text of each document."""
    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_rows(picked, ["text"], schema, rows, ["doc_id"])
