"""Removal of passages that an earlier text already holds.

Every window of words gets a 64-bit hash. Windows are dealt to buckets by the least hash of the
short runs of words in them, which neighbours mostly share, so a repeated passage goes to
few buckets. They are packed into arrays, so that a shuffled row holds thousands of them, and in
its bucket a window learns the smallest key that has it. A text then gets back only the hashes of its windows
that are not the first of their kind, and drops the words under them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import add_fields, column, split_words

WINDOW = 13
TEXTS_AT_ONCE = 2000
BYTES_PER_BUCKET = 12_000_000
FACTOR = 0x9E3779B97F4A7C15
# Within a bucket, 7 of the 8 bytes of a hash tell windows apart.
BYTES = 7
DROPPED_BITS = np.uint64(64 - 8 * BYTES)
RUN = 4  # words of the runs that deal a window to its bucket


def word_hashes(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(words: list[bytes], size: int = WINDOW) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    return run_hashes(word_hashes(words), size)


def run_hashes(run: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of every run of ``size`` words, put together from runs of 1, 2, 4..."""
    n = len(run) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total, done, length = np.zeros(n, np.uint64), 0, 1
    while True:
        power = np.uint64(pow(FACTOR, length, 1 << 64))
        if size & length:
            total = total * power + run[done : done + n]
            done += length
        length *= 2
        if length > size:
            break
        run = run[: -(length // 2)] * power + run[length // 2 :]
    total ^= total >> np.uint64(31)
    return total * np.uint64(FACTOR)


def dealt_windows(words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows of a text, and for each the least hash of the runs in it."""
    every = word_hashes(words)
    windows, first = np.unique(run_hashes(every, size), return_index=True)
    if not len(windows):
        return windows, windows
    runs = run_hashes(every, min(RUN, size))
    least = runs[: len(every) - size + 1].copy()
    for k in range(1, size - min(RUN, size) + 1):
        np.minimum(least, runs[k : k + len(least)], out=least)
    return windows, least[first] * np.uint64(FACTOR) >> np.uint64(20)


def _pack(marks: np.ndarray) -> bytes:
    """The lower bytes of each mark."""
    return marks.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :BYTES].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // BYTES, 8), np.uint8)
    wide[:, :BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, BYTES)
    return wide.view("<u8").ravel()


def _later_windows(bucket: pd.DataFrame) -> pd.DataFrame:
    """(key, marks): the windows of a bucket that a smaller key has too, by key."""
    marks = np.concatenate([_unpack(m) for m in bucket["marks"]])
    keys = np.concatenate([np.repeat(np.frombuffer(k, "<i8"), np.frombuffer(n, "<i4"))
                           for k, n in zip(bucket["keys"], bucket["counts"])])
    order = np.lexsort((keys, marks))
    marks, keys = marks[order], keys[order]
    first = np.flatnonzero(np.diff(marks, prepend=marks[0] + np.uint64(1)) != 0)
    smallest = np.repeat(keys[first], np.diff(first, append=len(marks)))
    later = keys > smallest
    marks, keys = marks[later], keys[later]
    order = np.argsort(keys, kind="stable")
    marks, keys = marks[order], keys[order]
    own, start = np.unique(keys, return_index=True)
    return pd.DataFrame({"key": own, "marks": [_pack(m) for m in np.split(marks, start[1:])] if len(own) else []})


def repeated_windows(df: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """(key, marks): per text, the hashes of its windows that a text with a smaller key has."""
    volume = df.agg(F.sum(F.octet_length(column(text)))).first()[0] or 0
    buckets = 16 + volume // BYTES_PER_BUCKET

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[i : i + TEXTS_AT_ONCE]
                hashes, runs = zip(*(dealt_windows(split_words(t), size) for t in rows["text"]))
                every = np.concatenate(hashes)
                texts = np.repeat(np.arange(len(rows)), [len(h) for h in hashes])
                to = (np.concatenate(runs) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                keys, out = rows["key"].to_numpy("int64"), []
                for part in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                    if len(part):
                        own, counts = np.unique(texts[part], return_counts=True)
                        out.append((to[part[0]], keys[own].tobytes(), counts.astype("<i4").tobytes(),
                                    _pack(every[part] >> DROPPED_BITS)))
                yield pd.DataFrame(out, columns=["bucket", "keys", "counts", "marks"])

    packed = (
        df.select(column(key).cast("long").alias("key"), column(text).alias("text"))
        .where("key is not null and text is not null")
        .mapInPandas(deal, "bucket long, keys binary, counts binary, marks binary")
    )
    return (packed.groupBy("bucket").applyInPandas(_later_windows, "key long, marks binary")
            .groupBy("key").agg(F.collect_list("marks").alias("marks")))


def remove_repeats(df: DataFrame, text: str = "text", key: str = "doc_id", size: int = WINDOW) -> DataFrame:
    """``df`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if a window of ``size`` words covers it whose words also stand, in a row, in
    a text with a smaller key (an integer). Windows are judged on the input. The kept words
    are joined by one space. Null texts have no words; rows that share a key don't remove
    each other's words, and a row without a key keeps all. Columns called like a result are
    replaced.
    """
    names = ["kept_text", "n_words", "n_removed"]

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        rows = []
        for value, repeated in zip(texts, marks):
            words = split_words(value)
            kept = words
            if repeated is not None:
                hashes = window_hashes(words, size) >> DROPPED_BITS
                at = np.flatnonzero(np.isin(hashes, np.concatenate([_unpack(m) for m in repeated])))
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + size, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            rows.append((b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=names)

    repeated = repeated_windows(df, text, key, size).withColumnRenamed("key", "_repeats_of")
    joined = df.join(repeated.withColumnRenamed("marks", "_marks"), column(key).cast("long") == F.col("_repeats_of"), "left")
    return add_fields(joined, cut(column(text), F.col("_marks")), names).drop("_marks", "_repeats_of")
