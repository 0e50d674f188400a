"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, in their own
columns, and the folder of the other tables. A stage never changes a column,
whatever its name, and passes on an empty table as it is. The last returns the
pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.llm import decontaminate, languages, packing, quality, sketch_join
from eventlane.llm.tables import rows_where, staged, without


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier finds likelier good than bad.
    Null and empty texts are scored like any others; repeated rows fare alike."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return rows_where(docs, lambda d, own: quality.score(d, model, text_col=own["text"], name="good"), F.col("good") >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in languages that the table's own ``lang`` column teaches,
    however many and however mixed. Texts that are null, have no letter, or fit
    none of these languages go."""
    model = languages.fit(docs)
    return rows_where(docs, lambda d, own: languages.identify(d, model, text_col=own["text"]), F.col("lang_fit") > 0)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 or more in their five-word
    shingles, the one with the least id. Documents without a word stay."""
    found = sketch_join.components(docs, words=5, percent=80)
    return without(docs, found.where(F.col("component_id") != F.col("doc_id")), "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage of ten words or more; null and
    empty texts have none."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    items = items.where(decontaminate.count_item_words(F.col("text")) >= 10)
    return rows_where(docs, lambda d, own: decontaminate.find_items(d, items, window=10, text_col=own["text"]), F.size("hits") == 0)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 4096, each document ended by id 2."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, length=4096)


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written out before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
