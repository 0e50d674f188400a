"""The operators over a folder of tables, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane import storage
from eventlane.llm import (
    curve_shards,
    decontaminate,
    languages,
    lexical_search,
    line_frequency,
    merkle,
    packing,
    quality,
    sketch_join,
    token_counts,
    toxicity,
    warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training."""
    return _fold(folds) == fold


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page as a WARC record, equal payloads once, and read the
    archives back."""
    written = warc.write_archives(_table(spark, folder, "pages"), storage.new_folder(spark, "warc"), "2026-01-01T00:00:00Z")
    records = warc.read_archives(spark, written, with_payload=False)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url",
        "fault",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = _held_out(5, 0)
    model = languages.fit(docs.where(~held_out))
    found = languages.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of their three-word
    shingles of at least 0.9."""
    return sketch_join.components(_table(spark, folder, "documents"), words=3, percent=90)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts along a Hilbert curve
    through source, language and length."""
    docs = _table(spark, folder, "documents")
    stored = curve_shards.write_shards(docs, storage.new_folder(spark, "shards"), ["source", "lang", "n_chars"], 40)
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted through an empty cache."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), path, storage.new_folder(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(3, 1)
    model = quality.fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = quality.score(docs, model, name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and the verdict on every document after lines that
    recur across its source are taken out."""
    return line_frequency.judge(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = packing.pack(_table(spark, folder, "documents"), path, end_id=2, length=4096)
    return cut.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_items(docs, _table(spark, folder, "benchmark"), window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "hits",
        "items",
    )


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document proved to be in the manifest, where half of them are first
    stripped of line breaks: those that had any must fail."""
    docs, columns = _table(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"]
    stripped = F.when(_fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    claim = merkle.leaf_digest([stripped if c == "text" else F.col(c) for c in columns])
    proofs = merkle.prove(merkle.build(docs, columns, "doc_id", "source", keep={"claim": claim}))
    folded = merkle.fold(F.col("claim"), F.col("path"))
    return proofs.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(3, 1)
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(docs, model, name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
