"""Word counting over text columns, splitting at single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.tokens import tokens


def tokenize(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the kept columns, ``pos`` (0-based) and ``token``."""
    return df.select(*keep, F.posexplode(tokens(F.col(text))).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_count(df: DataFrame, text: str = "text", by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., word, n): occurrences of each token, with map-side partial counts."""
    words = df.select(*by, F.explode(tokens(F.col(text))).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def as_text_pairs(counts: DataFrame, word: str = "word", n: str = "n") -> DataFrame:
    """Render pairs as '(word,n)' lines, unescaped."""
    return counts.select(F.concat(F.lit("("), F.col(word), F.lit(","), F.col(n).cast("string"),
                                  F.lit(")")).alias("value"))


def parse_text_pairs(lines: DataFrame, line: str = "value") -> DataFrame:
    """Read '(word,n)' lines back; the count follows the last comma, so words may hold commas."""
    body = F.expr(f"substring({line}, 2, length({line}) - 2)")
    count = F.substring_index(body, ",", -1)
    word = body.substr(F.lit(1), F.length(body) - F.length(count) - 1)
    return lines.select(word.alias("word"), count.cast("bigint").alias("n"))
