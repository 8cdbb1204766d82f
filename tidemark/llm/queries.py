"""The text operators applied to whole tables of a data folder.

Each job takes (spark, data_dir), where ``data_dir`` holds ``<table>.parquet``, and returns
one row per row of its table unless its docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    language_id,
    latent_leaks,
    lexical_search,
    license_rules,
    merkle_manifest,
    minhash_dedup,
    quality_rules,
    repeated_passages,
    secret_scan,
    sentencepiece_codec,
    simhash_dedup,
    token_counts,
    warc,
)
from tidemark.session import fresh_dir

PIECE_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def piece_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder`` (default: the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): each document's language, read from its text.

    A quarter of the documents, chosen by the CRC-32 of their id, is held out of the training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out)
    net = language_id.learn_language(docs.where(~F.col("held_out")))
    return language_id.predict_language(docs, net).select("doc_id", "held_out", "lang_pred", "score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_pieces, piece_ids, restored): SentencePiece ids of each whole text, and
    whether decoding them gives the text back."""
    model = sentencepiece_codec.read_model(piece_file())
    coded = sentencepiece_codec.encode_pieces(read(spark, data_dir, "documents"), model, verify=True)
    return coded.select(
        "doc_id",
        F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"),
        "piece_ids",
        "restored",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts, compression ratios and the verdict ``kept`` of each document."""
    judged = quality_rules.judge_quality(read(spark, data_dir, "documents"))
    return judged.select("doc_id", *quality_rules.NAMES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels found in each document."""
    found = license_rules.scan_licenses(read(spark, data_dir, "documents"))
    return found.select("doc_id", *license_rules.NAMES)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_words, n_tokens): word pieces of each document by greedy longest match."""
    pieces = token_counts.read_pieces(piece_file())
    counted = token_counts.count_tokens(read(spark, data_dir, "documents"), pieces)
    return counted.select("doc_id", "n_words", "n_tokens")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): SimHash groups of documents, by their smallest id."""
    return simhash_dedup.group_near_duplicates(read(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and read the archives back.

    (page_id, payload_bytes, payload_digest, record_type, refers_to): length and digest are
    those of the full payload, which a revisit shares with the page it refers to.
    """
    folder = fresh_dir(spark, "warc")
    warc.write_archives(read(spark, data_dir, "pages"), folder, key="page_id", uri="url", payload="html")
    records = warc.read_archives(spark, folder, lambda payload: {
        "n_bytes": F.octet_length(payload), "sha1": warc.sha1_base32(payload)})
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    revisit = F.col("record_type") == "revisit"
    return records.select(
        number("record_id").alias("page_id"),
        F.when(revisit, F.col("full_bytes").cast("long")).otherwise(F.col("n_bytes")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring("digest", 6, 32)).otherwise(F.col("sha1")).alias("payload_digest"),
        "record_type",
        F.when(revisit, number("refers_to")).alias("refers_to"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts by known form, their digest and all spans."""
    return secret_scan.digest_secrets(secret_scan.scan_secrets(read(spark, data_dir, "documents")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id, share, cosine, answered): the benchmark items that documents hold,
    word for word or paraphrased. Clean documents have no row."""
    bench = latent_leaks.read_benchmark(read(spark, data_dir, "benchmark"))
    found = latent_leaks.find_leaks(read(spark, data_dir, "documents"), bench)
    return found.withColumn("item", F.col("item").cast("long")).withColumnRenamed("item", "item_id")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256): what is left of each document without the
    passages that an earlier one holds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of the documents, by source, and a test of what it detects.

    (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): for the half of the
    documents whose id has an even CRC-32, the proof is checked against a text that has lost its
    line breaks. ``verified`` is false where that made a difference.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    damaged = F.when(altered, merkle_manifest.digest_of(*map(F.col, fields), F.replace("text", F.lit("\n"), F.lit(""))))
    made = merkle_manifest.build_manifest(
        read(spark, data_dir, "documents"), merkle_manifest.digest_of(*map(F.col, [*fields, "text"])),
        keep={"damaged": damaged})
    siblings = F.flatten(F.transform("siblings", lambda s: F.array(s["before"], s["after"])))
    folded = merkle_manifest.fold(F.coalesce("damaged", "leaf"), F.col("siblings"))
    return made.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, "").cast("binary"), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_id, rank, doc_id, score): the ten documents that match each benchmark item best."""
    return lexical_search.search_texts(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of documents that share at least 85% of
    their five-word shingles, and the one of each group that stays."""
    return minhash_dedup.group_similar(read(spark, data_dir, "documents"))
