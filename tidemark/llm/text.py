"""Helpers shared by the text operators: words, per-word memory, result columns."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint

# A side of a join with at most so many short rows is sent to every executor.
SMALL_ROWS = 100_000

# Characters that separate words. ``bytes.split()`` splits at exactly these.
WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words of a text as UTF-8 (null: none), with A-Z in lower case if ``lower`` is set."""
    if not text:
        return []
    whole = text.encode("utf-8", "surrogatepass")
    return (whole.lower() if lower else whole).split()


class Memo(dict):
    """Remembers ``compute(key)`` for the short keys that were asked for lately.

    A text repeats its words, so per-word work is done once per distinct word a Python
    worker sees. When ``limit`` keys are held they become the old generation, from which
    those still in use are taken over. Keys longer than ``max_length`` are computed but not
    kept, so memory stays below ``2 * limit`` short keys.
    """

    def __init__(self, compute: Callable, limit: int = 150_000, max_length: int = 64):
        super().__init__()
        self.compute, self.limit, self.max_length = compute, limit, max_length
        self.old: dict = {}

    def __missing__(self, key: Hashable):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.max_length:
            if len(self) >= self.limit:
                self.old = dict(self)
                self.clear()
            self[key] = value
        return value


def returning_memory(batches: Iterator) -> Iterator:
    """``batches``, and after each the memory that it has freed goes back to the system.

    Python workers outlive their tasks. The C library keeps what they free, about 100 MB for a
    batch of texts, and an executor has to have room for all of its workers, idle ones too.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        if trim:
            trim(0)


def column(name: str) -> Column:
    """A column by its exact name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: list[str]) -> list[Column]:
    """The columns of ``df`` except those called like one of ``names`` in any case."""
    taken = {n.lower() for n in names}
    return [column(c) for c in df.columns if c.lower() not in taken]


def add_fields(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields of a struct as columns; they replace columns of the same name."""
    kept = without(df, names)
    whole = "_fields_of_result"
    return df.select(*kept, result.alias(whole)).select(
        *kept, *(F.col(whole)[n].alias(n) for n in names)
    )


def sent_out_if_small(df: DataFrame) -> DataFrame:
    """``df``, checkpointed, and marked for a broadcast join if it has few rows.

    For short rows only. A larger table is joined by a shuffle; the result is the same.
    """
    kept = checkpoint(df)
    return F.broadcast(kept) if kept.count() <= SMALL_ROWS else kept
