"""Conversations from messages that quote one another.

In mail and forum archives the text of a message holds what it answers, each
level of quotation marked by a further ``>``. What a message quotes at a level
is linked by the hash of its normalised text to the message that said just
that, or else line by line, which gives every reply its parent; the quotes are
then taken out, so each thing is said once, and messages are ordered by how
they answer each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlane.llm.tables import bucket, id_buckets, staged

_MARKS = r"^(?:[ \t]*>)+"


def quoted_lines(text: Column) -> Column:
    """Each line of a text with its level of quotation (0: the message's own),
    without the marks."""

    def line(x: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(x, _MARKS, 0), F.lit(">"))
        return F.struct(level.alias("level"), F.regexp_replace(x, _MARKS + "[ \t]?", "").alias("text"))

    return F.transform(F.split(text, "\r?\n"), line)


def own_text(lines: Column) -> Column:
    return F.trim(F.array_join(F.filter(lines, lambda x: x["level"] == 0)["text"], "\n"), F.lit(" \t\r\n"))


def _passages(lines: Column) -> Column:
    """What a text says at each level of quotation: level, hash and number of
    words of the whole, and of each line that has a word. Case and white space
    make no difference, nor does where lines break for the whole."""
    words = lambda x: F.array_remove(F.split(F.lower(x), r"\s+"), "")
    keyed = F.transform(lines, lambda x: F.struct(x["level"].alias("level"), words(x["text"]).alias("words")))
    key = lambda w: F.struct(F.xxhash64(F.array_join(w, " ")).alias("said"), F.size(w).alias("n"))

    def of_level(known: Column, level: Column) -> Column:
        said = F.filter(known, lambda x: x["level"] == level)["words"]
        whole = key(F.flatten(said))
        return F.struct(level.alias("level"), whole["said"].alias("said"), whole["n"].alias("n"), F.transform(said, key).alias("lines"))

    known = F.array(F.filter(keyed, lambda x: F.size(x["words"]) > 0))
    return F.flatten(F.transform(known, lambda k: F.transform(F.array_distinct(k["level"]), lambda level: of_level(k, level))))


def _speakers(quotes: DataFrame, said: DataFrame) -> DataFrame:
    """``quotes`` (w, said, o, level, n) that an earlier message said, with the
    latest such message as ``source`` and whether it is the only one as
    ``alone``.

    Rows are sorted into ranges, and each looks back within its own; only what
    the first key of a range had before it comes from the ranges before. So a
    text that a whole archive repeats is spread over many tasks."""
    nothing = [F.lit(None).cast("int").alias(c) for c in ("level", "n")]
    rows = quotes.select("w", "said", "o", "level", "n", F.lit(None).cast(said.schema["o"].dataType).alias("by"))
    rows = rows.union(said.select("w", "said", "o", *nothing, F.col("o").alias("by")).distinct())
    rows = staged(rows.repartitionByRange("w", "said", "o").withColumn("part", F.spark_partition_id()), "sayings")

    first_keys = rows.groupBy("part").agg(F.min(F.struct("w", "said")).alias("k")).select("k.*").distinct()
    ranges = rows.join(F.broadcast(first_keys), ["w", "said"], "left_semi").groupBy("w", "said", "part")
    ranges = ranges.agg(F.min("by").alias("_first"), F.max("by").alias("_last"))
    earlier = Window.partitionBy("w", "said").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("w", "said", "part", *(f(c).over(earlier).alias(c) for f, c in ((F.min, "_first"), (F.max, "_last"))))
    # A message doesn't quote itself: of one message, quotes come first.
    back = Window.partitionBy("part", "w", "said").orderBy("o", F.col("by").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    near = rows.withColumns({"first": F.min("by").over(back), "last": F.max("by").over(back)}).where("by is null")
    found = near.join(F.broadcast(before), ["w", "said", "part"], "left")
    source, first = F.coalesce("last", "_last"), F.coalesce("_first", "first")
    return found.select("w", "o", "level", "n", source.alias("source"), (first == source).alias("alone")).where("source is not null")


def _parents(rows: DataFrame) -> DataFrame:
    """The message ``up`` that each reply answers, from ``w``, ``o`` and ``text``."""
    passages = rows.where(F.col("w").isNotNull() & F.col("o").isNotNull())
    passages = staged(passages.select("w", "o", F.inline(_passages(quoted_lines(F.col("text"))))), "passages")
    nearest = F.max(F.struct((-F.col("level")).alias("near"), "n", "source")).alias("whole")
    whole = _speakers(passages.where("level > 0"), passages.where("level = 0")).groupBy("w", "o").agg(nearest)
    whole = staged(whole, "whole-quotes")

    # Quotes nearer than the nearest that is some message's whole text.
    parts = passages.where("level > 0").join(whole, ["w", "o"], "left").where("whole is null or level < -whole.near")
    parts = staged(parts.select("w", "o", "level", F.inline("lines")), "quoted-lines")
    asked = F.broadcast(id_buckets(parts, "w"))
    said = passages.where("level = 0").join(asked, bucket(F.col("w")) == asked["_bucket"], "left_semi")
    votes = _speakers(parts, said.select("w", "o", F.inline("lines"))).groupBy("w", "o", "level", "source")
    votes = votes.agg(F.sum(F.when(F.col("alone"), F.col("n")).otherwise(0)).alias("own"), F.sum("n").alias("n"))
    most = F.max(F.struct((-F.col("level")).alias("near"), "own", "n", "source"))["source"]
    by_line = votes.groupBy("w", "o").agg(most.alias("up"))
    # A line's speaker is nearer than any whole text found for the same message.
    by_whole = whole.select("w", "o", F.col("whole.source").alias("up")).join(by_line, ["w", "o"], "left_anti")
    return by_whole.union(by_line)


def conversations(
    messages: DataFrame, within: str = "conv_id", order: str = "turn", text_col: str = "text", keep: tuple[str, ...] = ("role",)
) -> DataFrame:
    """One row for each message: ``within``, ``order``, the columns of
    ``keep``, ``text`` without quotes, ``reply_to`` (the ``order`` of the
    message it answers, or null), ``thread`` (that of the first message in its
    chain of replies) and ``depth`` (replies from there). Sorted by ``thread``,
    ``depth`` and ``order`` a conversation reads in the order of its replies.

    A message answers the earlier message of the same ``within`` whose own
    text is all that it quotes at the lowest level. If there is none, it
    answers the one that said most words of the quoted lines: first those of
    lines that no other earlier message said, then those of all lines, where a
    line counts for its latest speaker. Of equals, the latest. Messages that
    quote nothing known, or that lack ``within`` or ``order``, begin threads of
    their own. Rows that repeat both columns get the same parent. A null text
    stays null.
    """
    rows = messages.select(F.col(within).alias("w"), F.col(order).alias("o"), F.col(text_col).alias("text"))
    parents = staged(_parents(rows), "replies")

    chain = _threads(parents)
    links = parents.join(chain, ["w", "o"]).select("w", "o", F.col("up").alias("reply_to"), "thread", "depth")
    links = staged(links, "threads").withColumnsRenamed({"w": "_w", "o": "_o"})
    own = own_text(quoted_lines(F.col(text_col)))
    said_by = messages.select(F.col(within).alias("w"), F.col(order).alias("o"), *keep, own.alias("text"))
    joined = said_by.join(links, (F.col("w") == F.col("_w")) & (F.col("o") == F.col("_o")), "left")
    return joined.select(
        F.col("w").alias(within),
        F.col("o").alias(order),
        *keep,
        "text",
        "reply_to",
        F.coalesce("thread", "o").alias("thread"),
        F.coalesce("depth", F.lit(0).cast("long")).alias("depth"),
    )


def _threads(parents: DataFrame) -> DataFrame:
    """Each reply's first ancestor and how many replies lie between. The
    distance looked back doubles each round, and only replies whose chain goes
    on take part in the next."""
    replies = parents.select("w", F.col("o").alias("up"), F.lit(True).alias("going"))
    first = parents.join(replies, ["w", "up"], "left").select(
        "w",
        "o",
        F.col("up").alias("thread"),
        F.lit(1).cast("long").alias("depth"),
        F.coalesce("going", F.lit(False)).alias("going"),
    )
    moved, known = staged(first, "ancestors"), None
    while True:
        going, done = moved.where("going"), moved.where("not going")
        known = done if known is None else known.union(done)
        if going.isEmpty():
            return known.drop("going")
        up = known.union(going).select(
            "w",
            F.col("o").alias("thread"),
            F.col("thread").alias("_up"),
            F.col("depth").alias("_more"),
            F.col("going").alias("_going"),
        )
        further = going.join(up, ["w", "thread"]).select(
            "w", "o", F.col("_up").alias("thread"), (F.col("depth") + F.col("_more")).alias("depth"), F.col("_going").alias("going")
        )
        moved = staged(further, "ancestors")
