"""Token counts with a cache keyed by content and tokenizer version.

Counts are stored by the digests of a text and of the tokenizer. Only texts
without a stored count are encoded, each distinct text once, and their counts
are appended, so a rerun over a grown corpus encodes the new texts alone.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane import storage
from eventlane.llm import pieces, scan
from eventlane.llm.tables import added, staged

_CACHE = "tokenizer string, digest binary, n_tokens long"
_GROUP_BYTES = 4 << 20


def counted(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, encoding every row."""
    where = docs.columns.index(text_col)

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = scan.utf8(batch.column(where))
        table, out = pieces.piece_table(tokenizer), []
        for lo, hi in scan.row_groups(offsets, _GROUP_BYTES):
            _, size, first = table.encode(data, offsets[lo : hi + 1])
            out.append(pa.array(scan.sums(size, first)))
        return [pa.concat_arrays(out)]

    return added(docs, docs.sparkSession.range(0).select(F.lit(0).cast("long").alias("n_tokens")).schema.fields, count)


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``n_bytes`` (of the text
    in UTF-8) and ``n_tokens``.

    ``cache`` is a folder that keeps counts from run to run. The only
    normalisation of content that leaves every count as it is is to read a
    null as an empty text, so that is all that is done before the digest.
    Repeated ids and rows are counted like any others.
    """
    spark, version = docs.sparkSession, pieces.version(tokenizer)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn(
        "digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    )
    stored = spark.createDataFrame([], _CACHE)
    if storage.has_entries(spark, cache):
        stored = spark.read.schema(_CACHE).parquet(cache)
    stored = stored.where(F.col("tokenizer") == version).select("digest", "n_tokens")

    # For each distinct text without a count, the one row that is to be encoded.
    misses = staged(
        rows.groupBy("digest").agg(F.min("id").alias("id")).join(stored, "digest", "left_anti"), "token-misses"
    )
    texts = rows.alias("r").join(
        misses.alias("m"), (F.col("r.id").eqNullSafe(F.col("m.id"))) & (F.col("r.digest") == F.col("m.digest"))
    )
    fresh = counted(texts.select("r.digest", "r.text"), tokenizer).select("digest", "n_tokens").dropDuplicates(["digest"])
    fresh.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    counts = spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == version)
    # Two runs at once may both have stored a text; written out, the counts are a
    # plain scan to the join below, so Spark can split a text with many copies.
    counts = staged(counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "token-counts")
    narrow = rows.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return narrow.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
