"""Stages of the corpus pipeline. All texts here are made up for the tests."""

import random
import string

import pytest

import corpus_pipeline
from eventlane import storage

CLASHING = ["hits", "items", "n_words", "good", "score", "features", "lang_pred", "lang_fit", "id", "node", "component_id", "_bucket", "content"]


def test_short_benchmark_items_drop_no_document(spark):
    passage = "one two three four five six seven été nine ten"
    folder = storage.new_folder(spark, "test-pipeline")
    items = [("short", "Yes"), ("nine", "a-b c d e f g h i"), ("long", passage)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(0, "yes, it is"), (1, f"so {passage}, yes"), (2, "a b c d e f g h i")], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()] == [0, 2]


def test_a_document_in_three_languages_is_kept(spark):
    words = {"x": "abba baab abab ", "y": "cddc dccd cdcd ", "z": "effe feef efef "}
    rows = [(i, text * 40, lang) for i, (lang, text) in enumerate(words.items())]
    rows += [(3, "".join(text * 40 for text in words.values()), None), (4, "123 456", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [0, 1, 2, 3]


def test_texts_in_no_known_language_go(spark, docs_001):
    r = random.Random(3)
    letters = "".join(r.choices(string.ascii_lowercase + "   ", k=500))
    odd = [(-1, "東京は日本の首都であり、世界最大の都市圏を形成している。", None), (-2, letters, None), (-3, None, "en"), (-4, "", "en")]
    docs = docs_001.select("doc_id", "text", "lang").union(spark.createDataFrame(odd, "doc_id long, text string, lang string"))
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").select("doc_id").collect()}
    assert kept == {r["doc_id"] for r in docs_001.where("text rlike '[A-Za-z]'").select("doc_id").collect()}


@pytest.fixture
def folder(spark, docs_001):
    """Documents with columns named like those that the operators add, with
    labels and a benchmark; odd rows are made up."""
    at = storage.new_folder(spark, "test-pipeline")
    odd = docs_001.limit(1).selectExpr("-1 as doc_id", "cast(null as string) as text", "'' as lang", "null as source", "0L as n_chars")
    docs = docs_001.union(odd).selectExpr("*", *(f"concat('{c} ', doc_id) as {c}" for c in CLASHING))
    docs.write.parquet(f"{at}/documents.parquet")
    docs.selectExpr("doc_id", "cast(text not rlike '[#*$%&]{3}' as int) as quality").write.parquet(f"{at}/labels.parquet")
    items = [("a", " ".join(docs_001.orderBy("doc_id").first()["text"].split()[:30])), (None, "x"), ("b", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{at}/benchmark.parquet")
    return at


def test_stages_keep_the_documents_own_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {tuple(r) for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema
        assert {tuple(r) for r in kept.collect()} < before


def test_the_pipeline_packs_what_its_stages_keep(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in docs.collect()} and len(packed) > 50
