"""From raw documents to clean, encoded training text, in stages that are written and read again.

Each stage takes (spark, docs, data_dir) and returns what goes on. All but the last keep the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    latent_leaks,
    quality_rules,
    secret_scan,
    sentencepiece_codec,
    simhash_dedup,
)
from tidemark.llm.queries import piece_file, read
from tidemark.llm.text import sent_out_if_small
from tidemark.session import fresh_dir


OWN = "_own_row"


def with_own_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of id and text, so that documents sharing an id are told apart."""
    return docs.withColumn(OWN, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, those without a text among them."""
    return docs.where(quality_rules.quality_of(F.col("text"))["kept"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once.

    A missing id counts as the smallest. Documents that share an id but not a group all stay.
    """
    keyed = with_own_key(docs)
    groups = simhash_dedup.group_near_duplicates(keyed, key=OWN)
    rows = groups.groupBy(OWN, (F.col(OWN) == F.col("component_id")).alias("first")).count()
    copied = sent_out_if_small(rows.where("not first or count > 1"))
    repeated = keyed.join(copied.where("first"), OWN, "left_semi").dropDuplicates([OWN])
    return keyed.join(copied, OWN, "left_anti").unionByName(repeated).drop(OWN)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items, word for word or paraphrased."""
    bench = latent_leaks.read_benchmark(read(spark, data_dir, "benchmark"))
    keyed = with_own_key(docs).withColumn(OWN, F.col(OWN).cast("string"))
    leaks = latent_leaks.find_leaks(keyed, bench, key=OWN).select(OWN).distinct()
    return keyed.join(sent_out_if_small(leaks), OWN, "left_anti").drop(OWN)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; no document is lost."""
    masked = secret_scan.redact_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return sentencepiece_codec.encode_pieces(docs, sentencepiece_codec.read_model(piece_file()))


STAGES = [
    ("quality_rules", keep_good_text),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("sentencepiece_encoding", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is kept as Parquet in the shared folder."""
    docs = read(spark, data_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
