"""Quality rules: repetition within a document, and lines that recur across
the documents of a host.

Menus, notices and other boilerplate are lines that many documents of one
host share. They are found by counting, for each host and normalised line, the
documents that hold it, and comparing it with how many the host has; such
lines are taken out, and a document of which too little is left is rejected. Everything is built-in functions: the texts
are read once, and only hashes of lines are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm.tables import staged

BLANK = r"[\x20\x09-\x0D]+"
_WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANK), "")


def repeated_words(words: Column, window: int = _WINDOW) -> Column:
    """How many words lie inside runs of ``window`` words that occur twice or
    more in the array, first occurrences included."""

    def covered(runs: Column) -> Column:
        """From the hash of each run: runs in order of hash have their equals
        beside them; the places of those are then joined up."""
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(o: Column) -> Column:
            same = lambda e, i: (F.get(o, i - 1)["h"] == e["h"]) | (F.get(o, i + 1)["h"] == e["h"])
            return F.array_sort(F.transform(F.filter(o, same), lambda e: e["i"]))

        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        add = lambda a, p: F.struct(
            (a["n"] + p + window - F.greatest(p, a["end"])).alias("n"), (p + window).alias("end")
        )
        return F.aggregate(_let(ordered, places), start, add, lambda a: a["n"])

    def count(hashes: Column) -> Column:
        run = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window)))
        runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - window), run)
        return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(F.lit(0).cast("long")))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > window, _let(hashed, count)).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """A document's own counts, as a struct."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
    )
    return _let(split_words(text), of_words)


def line_hashes(text: Column) -> Column:
    """Hash and number of words of each line with a word; lines that differ
    in case or white space alone have the same hash."""
    of_line = lambda w: F.struct(F.xxhash64(F.array_join(w, " ")).alias("line"), F.size(w).alias("words"))
    lines = F.transform(F.split(F.lower(text), "\n"), lambda x: _let(split_words(x), of_line))
    return F.filter(lines, lambda x: x["words"] > 0)


def judge(
    docs: DataFrame,
    max_texts: int = 10,
    max_share: float = 0.02,
    least_words: int = 10,
    least_share: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, its own counts (see
    :func:`measures`), ``base_failed`` (fewer than 10 words, or over a fifth
    of them repeated in runs), ``removed_words`` (in lines that more than
    ``max_texts`` documents of its host hold, and more than ``max_share``
    of them all) and ``kept``.

    A document is kept if it hasn't failed and at least ``least_words`` words
    and ``least_share`` of its words are left. Documents with the same text
    count each, so a notice page that a host repeats unchanged is found too;
    rows that repeat both id and text count as one document. A null text has
    no words; documents without a host form one together; repeated ids and
    rows are judged one by one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Written once, so that the row numbers hold for every later use.
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.xxhash64(F.col(host_col).cast("string")), F.lit(0)).alias("host"),
            F.xxhash64(F.col(id_col), text).alias("document"),
            measures(text).alias("own"),
            line_hashes(text).alias("lines"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "line-frequency",
    )
    lines = rows.select("row", "host", "document", F.inline("lines"))
    # Only hosts so large that the share decides.
    large = rows.groupBy("host").agg((max_share * F.count_distinct("document")).alias("most")).where(F.col("most") > max_texts)
    large = staged(large, "large-hosts")

    def frequent(counts: DataFrame) -> DataFrame:
        found = counts.where(F.col("n") > max_texts).join(large, "host", "left")
        return found.where(F.col("most").isNull() | (F.col("n") > F.col("most"))).select("host", "line")

    often = frequent(lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")))
    seen = staged(lines.join(staged(often, "frequent-lines"), ["host", "line"]), "frequent-line-uses")
    texts = frequent(seen.groupBy("host", "line").agg(F.count_distinct("document").alias("n")))
    lost = seen.join(staged(texts, "removed-lines"), ["host", "line"])
    lost = lost.groupBy("row").agg(F.sum("words").alias("removed_words"))
    own = rows.select("row", "id", "own.*").join(lost, "row", "left")
    left = F.col("n_words") - F.col("removed_words")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        own.withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= least_words) & (left >= least_share * F.col("n_words")))
        .drop("row")
        .withColumnRenamed("id", id_col)
    )
