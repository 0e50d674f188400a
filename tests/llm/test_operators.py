"""The training-data operators against brute force, round trips and held-out
accuracy. All texts here are made up for the tests."""

import io
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlane import storage
from eventlane.llm import (
    components,
    curve_shards,
    decontaminate,
    languages,
    line_frequency,
    packing,
    quality,
    quotations,
    sketch_join,
    token_counts,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, group string, node long, score double"
WORDS = "amber birch cedar delta ember flint grove heath inlet jetty knoll larch mossy north ocean pearl".split()


def odd_texts() -> list:
    """Nulls, blanks, repeats, near copies and one long text."""
    r = random.Random(5)
    base = [r.choice(WORDS) + str(r.randrange(40)) for _ in range(120)]
    near = []
    for i in range(30):
        w = list(near[-1].split()) if near and i % 3 else list(base)
        w[r.randrange(len(w))] = f"new{i}"
        near.append(" ".join(w))
    long = " ".join(r.choice(WORDS) for _ in range(30_000))
    return [None, "", " \n\t", "one", "One", "one two", "Über uns, é x", "###", *near, near[0], near[0].upper(), long]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", i, "x", 1, 0.5) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def shingles(text, size):
    w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(odd_docs, size, percent):
    sets = [shingles(t, size) for t in odd_texts()]
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    found = by_id(sketch_join.components(odd_docs, size, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(s), least[i]) for i, s in enumerate(sets)
    }


def test_large_groups_are_compared_block_by_block(odd_docs, monkeypatch):
    want = by_id(sketch_join.components(odd_docs, 3, 90))
    monkeypatch.setattr(sketch_join, "BLOCK_SHINGLES", 600)
    assert by_id(sketch_join.components(odd_docs, 3, 90)) == want


def test_a_large_group_of_near_copies_is_not_compared_in_all_pairs_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(sketch_join, "BLOCK_SHINGLES", 1000)

    def rows(members):
        """Rows to compare again if all but three members are connected to the leader."""
        member = spark.range(members).select(
            F.lit(7).alias("first"), F.col("id").alias("node"), (F.col("id") == 0).alias("leads"),
            F.lit(100).alias("n"), F.lit(members // 5).alias("blocks"),
        )
        found = spark.range(members - 3).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("root"))
        cells = sketch_join._across_blocks(member, found)
        apart = {r["node"]: set() for r in cells.where(~F.col("joined")).collect()}
        everyone = cells.groupBy("group").agg(F.collect_list("node").alias("nodes")).collect()
        for cell in everyone:
            assert len(cell["nodes"]) == len(set(cell["nodes"]))
            for node in apart.keys() & set(cell["nodes"]):
                apart[node] |= set(cell["nodes"])
        assert len(apart) == 3 and all(len(met) == members for met in apart.values())
        return cells.count()

    assert rows(400) <= 2.1 * rows(200)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components.connected(links).collect()}
    assert roots == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_and_packed_ids_are_the_librarys(spark, odd_docs, tokenizer_dir, name):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/{name}"
    library = Tokenizer.from_file(path)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in odd_texts()]
    cache = storage.new_folder(spark, "test-cache")
    for _ in range(2):  # the second run finds every count in the cache
        found = by_id(token_counts.count_tokens(odd_docs, path, cache))
        assert {i: r["n_tokens"] for i, r in found.items()} == {i: len(x) for i, x in enumerate(ids)}
    assert spark.read.parquet(cache).count() == len({t or "" for t in odd_texts()})

    packed = packing.pack(odd_docs, path, end_id=2, length=512).cache()
    pieces = sorted(packed.collect(), key=lambda r: (r["doc_id"], r["start"]))
    got: dict = {}
    for r in pieces:
        assert r["start"] == len(got.setdefault(r["doc_id"], []))
        got[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert got == {i: [*x, 2] for i, x in enumerate(ids)}
    rows = sorted(packing.sequences(packed).collect(), key=lambda r: r["sequence_id"])
    assert {len(r["ids"]) for r in rows[:-1]} == {4 * 512}


def test_archives_come_back_whole(spark):
    html = ["<p>a</p>", "", None, "<p>a</p>", "é" * 5000, "x\r\n\r\ny", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://h/ä{i}", t, "z") for i, t in enumerate(html)], "page_id long, url string, html string, payload string")
    files = warc.write_archives(pages, storage.new_folder(spark, "test-warc"), "2026-01-01T00:00:00Z", archive_bytes=400)
    found = {int(r["record_id"]): r for r in warc.read_archives(spark, files).collect()}
    for i, t in enumerate(html):
        first = min(j for j, u in enumerate(html) if (u or "") == (t or ""))
        r = found[i]
        assert (r["fault"], r["payload_bytes"]) == (None, len((t or "").encode()))
        assert r["payload_digest"] == warc.payload_digest((t or "").encode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == i else ("revisit", str(first)))
        assert first != i or bytes(r["payload"]) == (t or "").encode()


def test_damaged_records_are_reported():
    good = [warc.encode_record(str(i), None, "2026-01-01T00:00:00Z", b"page %d" % i, None, 4) for i in range(3)]
    plain = zlib.decompress(good[1], 31).replace(b"page 1", b"pagE 1")
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    changed = pack.compress(plain) + pack.flush()
    faults = [r.fault for r in warc.read_records(io.BytesIO(good[0] + changed + good[2]))]
    assert faults == [None, "digest differs", None]
    assert [r.fault for r in warc.read_records(io.BytesIO(good[0] + good[1][:-20]))] == [None, "cut short"]


def test_benchmark_windows_match_a_plain_search(spark, odd_docs, monkeypatch):
    text = odd_texts()
    items = [("a", " ".join(text[9].split()[20:45])), ("b", "ONE, two"), ("c", None), ("d", "!"), ("e", "moss"), (None, "one"), ("f", " ".join(text[-1].split()[700:712]))]
    table = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: decontaminate.item_words(t)
    want = {}
    for i, t in enumerate(text):
        w, hit, names = words(t), set(), set()
        for name, item in items:
            p = words(item)
            k = min(10, len(p))
            windows = {tuple(p[j : j + k]) for j in range(len(p) - k + 1)} if name and k else set()
            for j in range(len(w) - k + 1 if windows else 0):
                if tuple(w[j : j + k]) in windows:
                    hit |= set(range(j, j + k))
                    names.add(name)
        want[i] = (len(w), sorted(hit), sorted(names))
    for most in (1_000_000, 5):  # in one pass, and in several
        monkeypatch.setattr(decontaminate, "MOST_PATTERNS", most)
        found = by_id(decontaminate.find_items(odd_docs, table))
        spread = lambda hits: [k for s in hits for k in range(s["first"], s["last"] + 1)]
        assert {i: (r["n_words"], spread(r["hits"]), r["items"]) for i, r in found.items()} == want


def test_languages_of_held_out_documents(docs_001, odd_docs):
    model = languages.fit(docs_001.where("doc_id % 5 != 0"))
    found = languages.identify(docs_001.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    odd = by_id(languages.identify(odd_docs, model))
    assert [odd[i]["lang_pred"] for i in (0, 1, 2, 7)] == ["und"] * 4
    assert odd[3]["lang_pred"] != "und" and odd[3]["score"] > 0


def test_two_languages_in_one_text_are_both_found():
    like = np.array([[0.0, -40.0, -50.0]] * 6 + [[-40.0, 0.0, -50.0]] * 3)
    assert languages.mixture(like, np.array([0, 9]), 2.0).round(3).tolist() == [[0.667, 0.333, 0.0]]


def test_trees_learn_a_rule_and_need_no_labels():
    x = np.random.default_rng(1).random((3000, 4))
    y = ((x[:, 1] > 0.6) ^ (x[:, 2] > 0.3)).astype(float)
    model = quality.train(x[:2000], y[:2000])
    assert ((quality.predict(model, x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    assert quality.predict(quality.train(x[:0], y[:0]), x[:2]).tolist() == [0.5, 0.5]


def test_repetition_counts_and_shared_lines(spark, odd_docs):
    notice = "please read the notice that every page of this site has at its end"
    own = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(12)]
    texts = [f"{t}\n{notice}" for t in own] + [f"{notice}\nshort own text", "a b c d e f " * 3]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = by_id(line_frequency.judge(docs, max_texts=10))
    assert [found[i]["kept"] for i in range(14)] == [True] * 12 + [False] * 2
    assert found[0]["removed_words"] == 14 and found[13]["n_repeat_words"] == 18


def test_a_large_host_needs_more_copies_of_a_line(spark):
    line = "a line of ten words that some pages have in common"
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(8))
    docs = [(i, f"{own(i)}\n{line}" if i % 1000 < 15 else own(i) * 2, "large" if i < 1000 else "small") for i in range(1020)]
    found = by_id(line_frequency.judge(spark.createDataFrame(docs, "doc_id long, text string, source string")))
    assert [found[i]["removed_words"] for i in (0, 14, 1000, 1014)] == [0, 0, 11, 11]


def test_a_notice_repeated_unchanged_is_boilerplate(spark):
    notice = "this page has moved and will be back at its old place soon"
    docs = [(i, notice, "s") for i in range(12)] + [(20, f"{notice} after all", "s")] * 12
    found = line_frequency.judge(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert {(r["doc_id"], r["kept"]) for r in found} == {*((i, False) for i in range(12)), (20, True)}


def own_counts(text) -> tuple:
    text = text or ""
    w = re.findall("[^\x20\x09-\x0d]+", text)
    runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    repeated = {k for i, r in enumerate(runs) if r in often for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = len(re.findall("[#*$%&|<>]", text))
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_own_counts_match_plain_python(spark, odd_docs, docs_001):
    made = ["a b c d e\na b c d e", "a " * 9, "a b c d e x b c d e x b", "x\n\nx\r\nx\n x\nx", "𝒳 é\u00a0b | <#>\x1c\x0b c", "b c d e f b c d e f"]
    docs = odd_docs.select("doc_id", "text", "source").union(docs_001.select("doc_id", "text", "source"))
    docs = docs.union(spark.createDataFrame([(0, t, None) for t in made], "doc_id long, text string, source string"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = Counter(tuple(r[c] for c in ["doc_id", *columns]) for r in line_frequency.judge(docs).collect())
    assert found == Counter((r["doc_id"], *own_counts(r["text"])) for r in docs.collect())


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(512).selectExpr("cast(id % 8 as int) a", "cast(id div 8 % 8 as int) b", "cast(id div 64 as int) c")
    rows = cells.select("a", "b", "c", curve_shards.hilbert_index([cells.a, cells.b, cells.c], 3).alias("i")).orderBy("i").collect()
    assert [r["i"] for r in rows] == list(range(512))
    assert {sum(abs(p[k] - q[k]) for k in range(3)) for p, q in zip(rows, rows[1:])} == {1}


def test_shards_are_even_and_hold_every_document(spark, odd_docs):
    found = curve_shards.write_shards(odd_docs, storage.new_folder(spark, "test-shards"), ["source", "lang", "n_chars"], 4)
    rows = found.collect()
    slots: dict = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(r["text"] or "" for r in rows) == sorted(t or "" for t in odd_texts())
    assert len(slots) == 4 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_replies_find_what_they_quote(spark):
    mails = [
        (1, 0, "u", "Where is the key?\nI looked everywhere."),
        (1, 1, "v", "Under the mat.\n> Where is the KEY?\n> I looked  everywhere."),
        (1, 2, "u", "> Under the mat.\n> > Where is the key?\nThanks!"),
        (1, 3, "w", "Which mat?\n> Under the mat."),
        (1, 4, "w", "> nobody said this\nA new matter"),
        (None, 5, "x", "> Under the mat."),
        (2, None, "x", None),
    ]
    table = spark.createDataFrame(mails, "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["turn"]): tuple(r)[3:] for r in quotations.conversations(table).collect()}
    assert found == {
        (1, 0): ("Where is the key?\nI looked everywhere.", None, 0, 0),
        (1, 1): ("Under the mat.", 0, 0, 1),
        (1, 2): ("Thanks!", 1, 0, 2),
        (1, 3): ("Which mat?", 1, 0, 2),
        (1, 4): ("A new matter", None, 4, 0),
        (None, 5): ("", None, 5, 0),
        (2, None): (None, None, None, 0),
    }


def test_repeated_lines_do_not_mislead_replies(spark):
    foot = "this footer of ten words ends every mail we send"
    quote = lambda text: "\n".join(f"> {x}" for x in text.split("\n"))
    said = [f"Shall we meet?\n{foot}", f"Yes\n{foot}", f"Where then?\nI know no place.\n{foot}", f"No idea\n{foot}"]
    mails = [*said, f"Good\n{quote(said[1])}\n{foot}", f"At home\n> Where then?\n> {foot}\n{foot}", f"Fine\n{quote(said[0])}", f"Yes\n{foot}", f"So\n{quote(said[1])}"]
    want = [None] * 4 + [1, 2, 0, None, 7]
    table = spark.createDataFrame([(c, i, "u", t) for c in range(3) for i, t in enumerate(mails)], "conv_id long, turn long, role string, text string")
    for coalesced in ("true", "false"):  # few ranges of sorted rows, and many
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
        found = sorted(((r["conv_id"], r["turn"], r["reply_to"]) for r in quotations.conversations(table).collect()), key=lambda r: r[:2])
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert found == [(c, i, p) for c in range(3) for i, p in enumerate(want)]


def test_long_chains_of_replies(spark):
    chain = [(c, i, "u", f"say {c} {i}" + (f"\n> say {c} {i - 1}" if i else "")) for c, n in ((1, 21), (2, 2), (3, 1)) for i in range(n)]
    found = quotations.conversations(spark.createDataFrame(chain, "conv_id long, turn long, role string, text string"))
    assert sorted((r["conv_id"], r["turn"], r["thread"], r["depth"]) for r in found.collect()) == [(c, i, 0, i) for c, i, *_ in chain]


def test_empty_tables_give_empty_results(spark, no_docs, tokenizer_dir):
    path, folder = f"{tokenizer_dir}/word_bpe_49k.json", lambda: storage.new_folder(spark, "test-empty")
    items = spark.createDataFrame([], "item_id string, text string")
    results = [
        sketch_join.components(no_docs, 3, 90),
        token_counts.count_tokens(no_docs, path, folder()),
        packing.pack(no_docs, path, 2),
        decontaminate.find_items(no_docs, items),
        languages.identify(no_docs, languages.fit(no_docs)),
        quality.score(no_docs, quality.fit(no_docs, no_docs.selectExpr("doc_id", "1 as quality"))),
        line_frequency.judge(no_docs),
        curve_shards.write_shards(no_docs, folder(), ["source", "n_chars"], 4),
        warc.read_archives(spark, warc.write_archives(no_docs.selectExpr("doc_id as page_id", "text as url", "text as html"), folder(), "2026-01-01T00:00:00Z")),
        quotations.conversations(no_docs.selectExpr("doc_id as conv_id", "n_chars as turn", "lang as role", "text")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
