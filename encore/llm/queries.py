"""Runnable jobs over the tables of a data folder, each ``(spark, data_dir) -> DataFrame``.

Tokenizer files are looked for in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.chats import render_chats
from encore.llm.clusters import cluster_vectors
from encore.llm.mixing import mix_report
from encore.llm.nearest import top_matches
from encore.llm.packing import pack_documents
from encore.llm.pieces import decode_pieces, encode_pieces
from encore.llm.private_data import find_private_data
from encore.llm.quality_model import learn_quality, score_quality
from encore.llm.repetition import measure_repetition
from encore.llm.secret_scan import BASE_RULES, scan_secrets
from encore.llm.similar import Similarity, similar_groups
from encore.llm.tokenfile import read_token_files, write_token_files
from encore.llm.turn_trie import conversation_trie
from encore.session import new_run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents encoded to token files and read back: where each lies, its length and a checksum."""
    path = new_run_dir(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by strict patterns and by the span model."""
    return find_private_data(table(spark, data_dir, "documents"))


def held_out(doc_id: str) -> Column:
    """A fixed third of the documents, never used to learn from labels."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out third."""
    documents = table(spark, data_dir, "documents")
    machine = learn_quality(documents, table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return score_quality(documents, machine).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", "predicted")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the verdict on every document."""
    return measure_repetition(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "longest_repeat")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of at most 1024 tokens, one row per piece."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations collapsed to their longest versions and rendered."""
    return render_chats(table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = table(spark, data_dir, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles, through links."""
    return similar_groups(table(spark, data_dir, "documents"), Similarity(shingle=4, percent=85))


def spans_text(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined with commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda finding: finding["kind"] == kind


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned once per distinct text into a new ledger."""
    found = scan_secrets(table(spark, data_dir, "documents"), posixpath.join(new_run_dir(spark, "secrets"), "ledger"))
    base = F.filter("findings", lambda f: f["order"] < len(BASE_RULES))
    counts = [F.size(F.filter("findings", of_kind(rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(spans_text(base).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("findings")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix takes in which sources weigh 3, 1, 2, 3, 1, 2, ..."""
    return mix_report(table(spark, data_dir, "documents"))


def turn_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of conversations rebuilt from shared first turns, with what sharing them saves."""
    return conversation_trie(table(spark, data_dir, "conversations"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster among 40, with a checksum of the cluster's centroid."""
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return (cluster_vectors(table(spark, data_dir, "embeddings"))
            .withColumn("centroid_sha256", F.sha2(components.cast("binary"), 256)).drop("centroid"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to sentence pieces and decoded again: the number of ids, and checksums of both."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(table(spark, data_dir, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
