"""Word-count jobs over chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sketches, topk, words
from tidemark.session import fresh_dir
from tidemark.sources import tables
from tidemark.sources.text import read_lines


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n) over all chat messages."""
    return words.word_count(tables.chat_lines(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, pos, token) for every token of every message."""
    return words.tokenize(tables.chat_lines(spark, data_dir), keep=("msg_id",)).select(
        "msg_id", "pos", "token"
    )


def word_count_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """(channel, word, n) over all chat messages."""
    return words.word_count(tables.chat_lines(spark, data_dir), by=("channel",))


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words with exact counts and 1-based rank."""
    counts = words.word_count(tables.chat_lines(spark, data_dir))
    return topk.top_n(counts, n, [F.col("n").desc(), F.col("word").asc()]).select("word", "n", "rank")


def approx_word_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with estimated counts, in bounded memory."""
    toks = tables.chat_lines(spark, data_dir).select(
        F.explode(words.tokens(F.col("text"))).alias("word")
    )
    return sketches.top_items(toks, "word", k).select("word", "n_est")


def save_text_pairs(counts: DataFrame, path: str) -> None:
    """Save (word, n) pairs as '(word,n)' text lines into a new folder (an existing one
    is refused, never replaced)."""
    words.as_text_pairs(counts).write.mode("errorifexists").option("lineSep", "\n").text(path)


def sink_text_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save chat word counts as '(word,n)' lines and return the saved lines read back."""
    out_dir = out_dir or fresh_dir(spark, "word-pairs")
    save_text_pairs(words.word_count(tables.chat_lines(spark, data_dir)), out_dir)
    return spark.read.option("lineSep", "\n").text(out_dir).select(F.col("value").alias("line"))


def word_count_file(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """The word-count job over a folder of text files: count, save as '(word,n)' lines,
    and return the saved counts parsed back."""
    out_dir = out_dir or fresh_dir(spark, "word-count")
    lines = read_lines(spark, text_dir).select(F.col("line").alias("text"))
    save_text_pairs(words.word_count(lines), out_dir)
    saved = spark.read.option("lineSep", "\n").text(out_dir)
    return words.parse_text_pairs(saved)
