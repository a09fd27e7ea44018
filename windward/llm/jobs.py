"""Corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.llm import (
    decontamination,
    exact_copies,
    language,
    near_copies,
    near_vectors,
    packing,
    personal_data,
    secrets,
    sharding,
    toxicity,
)
from windward.sources.tables import read_table

#: The tokenizer whose ids the packed sequences hold, in the folder named by ``TOKENIZER_DIR``.
TOKENIZER = "word_bpe_49k.json"

#: Chance from which a document counts as toxic.
TOXIC_FROM = 0.35


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each row's ids as little-endian unsigned 32-bit numbers."""
    values, ends = np.asarray(ids.values, "<u4"), np.asarray(ids.offsets)
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 4,096 tokens."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    packed = packing.pack_documents(docs, tokenizer_file())
    return packed.select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        ids_crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        F.col("offset").cast("long").alias("offset"),
    )


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of its group of identical texts."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return exact_copies.mark_copies(docs).drop("text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 24 shards of nearly equal bytes, equal texts together."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    placed = sharding.shard_rows(docs, size, F.coalesce("text", F.lit("")), 24)
    return placed.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its SimHash fingerprint and its group of near copies."""
    return near_copies.near_copy_groups(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding its links to nearly equal ones, and its group's first."""
    return near_vectors.near_vector_groups(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def span_digest(docs: DataFrame, kinds: list[str]) -> DataFrame:
    """``doc_id``, a count for each base kind, the base spans' digest, and all ``spans`` as text."""

    def written_out(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    counts = [number(kind) for kind in kinds]
    return docs.select("doc_id", *counts, F.sha2(written_out(base), 256).alias("base_sha256"), written_out("spans").alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", secrets.find_secrets(F.col("text").cast("binary")).alias("spans"))
    return span_digest(found, ["assign", "access", "hex"])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    find = personal_data.finder(personal_data.fit(docs))
    return span_digest(docs.select("doc_id", find("text").alias("spans")), personal_data.KINDS)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, with a model fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]))
    scored = docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "s.severity", "s.toxic_chance", (F.col("s.toxic_chance") >= TOXIC_FROM).alias("toxic"))


def identified_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with their language; a document's source is its host, ``lang`` what it declares."""
    model = language.fit(docs)
    return language.identify(docs, model, F.col("text"), F.col("lang"), F.col("source"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang", "source"])
    return identified_documents(docs).select("doc_id", "language", "confidence", F.col("identified").alias("kept"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup and address."""
    model = language.fit(read_table(spark, tables_dir, "documents", ["text", "lang"]))
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    host = F.regexp_extract("url", "^[a-zA-Z]+://([^/:?#]+)", 1)
    found = language.identify(pages, model, language.page_text(F.col("html")), language.page_language(F.col("html")), host)
    return found.select("page_id", "url", "language", "confidence", "identified")
