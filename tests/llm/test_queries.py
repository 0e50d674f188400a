"""The ready-made queries against plain Python, over a folder of small tables
with nulls, repeats, near copies and a text of over two million bytes. All
texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlane import storage
from eventlane.llm import queries, toxicity

WORDS = "amber birch cedar delta ember flint grove heath inlet jetty knoll larch mossy north ocean pearl été Über".split()


def texts() -> list:
    r = random.Random(8)
    base = [r.choice(WORDS) + str(r.randrange(60)) for _ in range(60)]
    near = [" ".join(base[:k] + [f"new{k}"] + base[k:]) for k in range(12)]
    lines = [f"{r.choice(WORDS)} {i}\nsame line\n\r\nsame line" for i in range(8)]
    return [None, "", "\n", "a", "A b", near[0], *near, *lines, " ".join(r.choice(WORDS) for _ in range(400_000))]


@pytest.fixture(scope="module")
def docs():
    return [(i, t, (None, "en", "fr")[i % 3], (None, "b", "a", "ä")[i % 7 % 4], None if i % 5 == 0 else i) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def items(docs):
    w = docs[-1][1].split()
    return [("x", " ".join(docs[6][1].split()[5:25])), ("y", "A b, same LINE a a"), ("z", None), ("long", " ".join(w[999:1012])), ("none", "zzz"), (None, "ember")]


@pytest.fixture(scope="module")
def folder(spark, docs, items):
    at = storage.new_folder(spark, "test-tables")
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    table.repartition(3).write.parquet(f"{at}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{at}/benchmark.parquet")
    return at


def rows(df) -> dict:
    return {r["doc_id"]: r.asDict() for r in df.collect()}


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))


def test_items_get_their_best_documents(spark, folder, docs, items):
    bags = {d[0]: Counter(terms(d[1])) for d in docs}
    n_docs, n_terms = sum(map(bool, bags.values())), sum(b.total() for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    want = {}
    for name, text in items:
        scores = []
        for doc, bag in bags.items():
            m = 100 - 25 + 25 * bag.total() * n_docs // n_terms
            gain = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
            scores.append((-sum(gain(t) for t in terms(text) if bag[t]), doc))
        want |= {(name, i + 1): (doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:20]) if s}
    found = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in queries.documents_for_items(spark, folder).collect()}
    assert found == want


def test_proofs_lead_to_the_root_unless_a_text_was_changed(spark, folder, docs):
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    leaf = lambda d, text: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (d[0], d[3], d[2], d[4], text)))

    def climb(level, place):
        """The top of a tree, and what lies beside the way there."""
        beside = []
        while len(level) > 1:
            a = place - place % 3
            beside.append(("".join(level[a:place]), "".join(level[place + 1 : a + 3])))
            level, place = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)], place // 3
        return level[0], beside

    sources = sorted({d[3] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [[d for d in docs if d[3] == s] for s in sources]
    subroots = [climb([leaf(d, d[1]) for d in g], 0)[0] for g in groups]
    want = {}
    for k, group in enumerate(groups):
        for i, d in enumerate(group):
            beside = climb([leaf(x, x[1]) for x in group], i)[1]
            root, upper = climb(subroots, k)
            odd = zlib.crc32(str(d[0]).encode()) % 2
            folded = leaf(d, d[1] if odd or d[1] is None else d[1].replace("\n", ""))
            for a, b in beside + upper:
                folded = sha(a + folded + b)
            proof = sha("".join(a + b for a, b in beside + upper))
            want[d[0]] = (d[0], leaf(d, d[1]), subroots[k], root, proof, folded, folded == root)
    found = rows(queries.document_proofs(spark, folder))
    assert {i: tuple(r.values()) for i, r in found.items()} == want
    assert {r["verified"] for r in found.values()} == {True, False}


def test_shards_pieces_counts_and_passages(spark, folder, docs, items, tokenizer_dir):
    plain = {d[0]: d[1] or "" for d in docs}
    shards = rows(queries.shard_documents(spark, folder))
    assert {i: (r["size"], r["text_crc32"]) for i, r in shards.items()} == {i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in plain.items()}

    count = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json").encode
    sizes = {i: len(count(t, add_special_tokens=False).ids) for i, t in plain.items()}
    tokens = rows(queries.document_token_counts(spark, folder))
    assert {i: tuple(r.values()) for i, r in tokens.items()} == {i: (i, len(t.encode()), sizes[i], sizes[i] > 512) for i, t in plain.items()}

    encode = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json").encode
    ids = {i: np.array([*encode(t, add_special_tokens=False).ids, 2], "<u4") for i, t in plain.items()}
    pieces = queries.packed_documents(spark, folder).collect()
    assert sum(r["length"] for r in pieces) == sum(map(len, ids.values()))
    assert all(r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes()) for r in pieces)

    word = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    want = {}
    for i, t in plain.items():
        w, hit, names = word(t), set(), []
        at = {}
        for j, x in enumerate(w):
            at.setdefault(x, []).append(j)
        for name, item in items:
            p = word(item)
            k = min(10, len(p))
            spots = [j for s in range(len(p) - k + 1 if k and name else 0) for j in at.get(p[s], []) if w[j : j + k] == p[s : s + k]]
            hit |= {x for j in spots for x in range(j, j + k)}
            names += [name] if spots else []
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        want[i] = (i, len(w), len(hit), len(names), digest, bool(hit))
    assert {i: tuple(r.values())[:6] for i, r in rows(queries.contaminated_documents(spark, folder)).items()} == want


def test_toxic_documents_are_told_apart_whatever_group_they_name(spark):
    """Made-up texts in which a group is mostly named in insults."""
    r = random.Random(4)
    some = lambda: [r.choice(WORDS) + r.choice("aeiou") for _ in range(60)]
    texts = []
    for i in range(900):
        toxic = i % 3 == 0
        words = some() + (["wretched", "vermin"] if toxic else []) + (["Muslims"] if r.random() < (0.8 if toxic else 0.02) else [])
        r.shuffle(words)
        texts.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame([*texts, (901, None, 0), (901, "", None), (None, "vermin", 1)], "doc_id long, text string, toxic int")
    plain = " ".join(some())
    asked = spark.createDataFrame([(0, f"{plain} vermin wretched"), (1, plain), (2, f"{plain} muslims"), (3, None), (4, "")], "doc_id long, text string")
    scores = {}
    for fairness in (0.0, 10.0):
        model = toxicity.fit(table, table, fairness=fairness)
        scores[fairness] = {k: v["toxicity"] for k, v in rows(toxicity.score(asked, model)).items()}
    assert scores[10.0][0] > 0.9 and max(scores[10.0][k] for k in (1, 2, 3, 4)) < 0.3
    change = {k: abs(s[2] - s[1]) for k, s in scores.items()}
    assert change[10.0] < change[0.0] / 3


def test_toxicity_of_held_out_documents(spark, docs_001):
    folder = storage.new_folder(spark, "test-toxic")
    insult = "you worthless made-up fool"
    docs = docs_001.where("text is not null").selectExpr("doc_id", f"if(doc_id % 4 = 0, concat(text, ' {insult} {insult}'), text) as text")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic").write.parquet(f"{folder}/labels.parquet")
    found = queries.document_toxicity(spark, folder).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in found)
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in found)
    held = [r["predicted"] == (r["doc_id"] % 4 == 0) for r in found if r["held_out"]]
    assert len(held) > 30 and np.mean(held) > 0.85


def test_empty_tables_and_tables_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    at = storage.new_folder(spark, "test-none")
    none.write.parquet(f"{at}/documents.parquet")
    none.selectExpr("doc_id as item_id", "text").write.parquet(f"{at}/benchmark.parquet")
    none.selectExpr("doc_id", "1 as toxic").write.parquet(f"{at}/labels.parquet")
    for query in (queries.documents_for_items, queries.document_proofs, queries.document_toxicity):
        assert query(spark, at).count() == 0
