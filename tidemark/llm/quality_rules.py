"""Quality rules for texts: repetition counts and compression bands.

A text that a general compressor shrinks far more than prose repeats itself; one that it
hardly shrinks is encoded data or noise. Short texts compress worse than long ones, so
each length has limits of its own; the upper ones lie just below what base64 of random bytes
reaches, which leaves room for prose in scripts of several bytes a letter. Fixed chunks are judged as well, because one bad
stretch hides in the ratio of a long text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import add_fields, column, returning_memory, split_words

# From so many bytes on: the least and the most that compressed size / size may be.
BANDS = ((0, 0.0, 9.0), (256, 0.38, 0.86), (384, 0.38, 0.83), (512, 0.33, 0.8), (768, 0.33, 0.785),
         (1024, 0.28, 0.76), (2048, 0.28, 0.75), (4096, 0.22, 0.74), (16384, 0.18, 0.72))
CHUNK_BYTES = 2048
CHUNK_STEP = 512  # chunks overlap, so that a bad stretch fills some wherever it begins
CHUNK_BAND = (0.25, 0.76)
CHUNK_SHARE = 0.3
LEVEL = 3

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, zstd_ratio double, bad_chunks double, kept boolean")
NAMES = [f.split()[0] for f in FIELDS.split(", ")]


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside a window of ``size`` words that occurs twice or more in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    # Equal windows have equal sums, so only windows whose sum repeats need comparing.
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = np.zeros(n, np.uint64)
    for k in range(size):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    order = np.argsort(sums, kind="stable")
    same = sums[order[1:]] == sums[order[:-1]]
    if not same.any():
        return 0
    maybe = np.zeros(n, bool)
    maybe[order[1:][same]] = maybe[order[:-1][same]] = True
    windows = {int(i): tuple(words[i : i + size]) for i in np.flatnonzero(maybe)}
    times = Counter(windows.values())
    edges = np.zeros(len(words) + 1, np.int64)
    for i, window in windows.items():
        if times[window] > 1:
            edges[i] += 1
            edges[i + size] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def compression(raw: bytes, compress) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of it in chunks out of band, and whether both pass."""
    if not raw:
        return 0.0, 0.0, True
    ratio = len(compress(raw)) / len(raw)
    low, high = next(band[1:] for band in reversed(BANDS) if len(raw) >= band[0])
    last = len(raw) - CHUNK_BYTES
    bad = end = 0
    for start in [*range(0, last, CHUNK_STEP), last] if last >= 0 else []:
        chunk = len(compress(raw[start : start + CHUNK_BYTES])) / CHUNK_BYTES
        if not CHUNK_BAND[0] <= chunk <= CHUNK_BAND[1]:
            bad += start + CHUNK_BYTES - max(start, end)
            end = start + CHUNK_BYTES
    bad /= len(raw)
    return ratio, bad, low <= ratio <= high and bad <= CHUNK_SHARE


def measure(text: str | None, compress) -> tuple:
    text = text or ""
    words = split_words(text)
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    ratio, bad, passes = compression(text.encode("utf-8", "surrogatepass"), compress)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            repeated_lines(text), repeated, failed, ratio, bad, passes and not failed)


def quality_of(text: Column) -> Column:
    """The counts, compression ratios and the verdict ``kept`` of a whole text, as a struct.

    A null text counts as an empty one: no words, so not kept.
    """

    @F.pandas_udf(FIELDS)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        for texts in returning_memory(batches):
            yield pd.DataFrame([measure(t, compress) for t in texts], columns=NAMES)

    return judge(text)


def judge_quality(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the fields of :func:`quality_of` for each row.

    Rows are judged alone, repeated ones alike. Columns called like a result are replaced,
    all others stay.
    """
    return add_fields(df, quality_of(column(text)), NAMES)
