"""Similarity join of documents on their word shingles, by parity sketches.

A document's shingles are dealt by hash into parts, and the shingles of a part
are combined by exclusive or. A part differs between two documents only if a
shingle in it is in just one of them. So if at most ``d`` shingles are in just
one, some of any ``d + 1`` parts agree, and a join on parts finds every linked
pair. Only documents of like size can be linked, so the number of parts is set
for each size band, and a document near a band's lower end joins the band
below as well.

Documents that share a part meet in the group of the first of them. There a
sketch of one parity bit for each of 512 or more cells comes first: the number
of bits in which two sketches differ is a lower bound on the shingles in just
one of the documents. A longer document has more cells, always a power of two
times 512, so that its sketch folds to the length of a shorter one. What passes is compared shingle by shingle, unless both are
already known to be connected, so a group yields links along a tree and never
all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm import scan
from eventlane.llm.components import connected
from eventlane.llm.tables import bucket, id_buckets, staged

_GROUP_BYTES = 1 << 20
_ROW_BITS = 12
_HASH_BITS = 64 - _ROW_BITS
_CELLS = 512
_MOST_CELLS = 1 << 20
#: Shingles compared in one task at most; larger groups are dealt into blocks.
BLOCK_SHINGLES = 2_000_000

# Size bands: each begins at about three times the size of the one before.
_BANDS = np.unique(np.round(3.0 ** np.arange(26)).astype(np.int64))


def _most_apart(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles can at most be in just one of two linked documents,
    if one has ``n``."""
    return (100 * n // percent) * (100 - percent) // 100


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each of up to 4096 rows as sorted hashes, row by
    row, and where each row's begin. Fewer than ``size`` words are one
    shingle; no words, none."""
    w = scan.words(data, offsets, ~scan.SPACE)
    h, n = scan.span_hashes(data, w.start, w.end, scan.LOWER), np.diff(w.first)
    owner, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for length in range(1, size + 1):
        rows = np.flatnonzero(n >= size if length == size else n == length)
        count = n[rows] - length + 1
        at = np.repeat(w.first[:-1][rows] - np.cumsum(count) + count, count) + np.arange(count.sum())
        value = np.full(len(at), length, np.uint64)
        for k in range(length):
            value = scan.mix(value * np.uint64(31) + h[at + k])
        owner.append(np.repeat(rows, count))
        found.append(value)
    key = np.concatenate(owner).astype(np.uint64) << np.uint64(_HASH_BITS) | np.concatenate(found) >> np.uint64(_ROW_BITS)
    key.sort()
    key = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
    first = np.searchsorted(key >> np.uint64(_HASH_BITS), np.arange(len(n) + 1).astype(np.uint64))
    return key & np.uint64((1 << _HASH_BITS) - 1), first


def _part_keys(s: np.ndarray, first: np.ndarray, band: np.ndarray, rows: np.ndarray, percent: int):
    """Rows and keys of the parts by which ``rows`` join in their ``band``."""
    n = np.diff(first)[rows]
    band_most = _most_apart(_BANDS[band + 1] - 1, percent)  # one of each pair is of this band
    most = np.minimum(_most_apart(n, percent), band_most)
    parts = np.ceil(1.25 * (band_most + 1)).astype(np.int64) + 4
    at = np.repeat(first[:-1][rows] - np.cumsum(n) + n, n) + np.arange(n.sum())
    owner = np.repeat(np.arange(len(rows)), n)
    part = (s[at] * (parts[owner] / float(1 << _HASH_BITS))).astype(np.int64)  # ascends within a row
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1]))) if len(at) else at
    owner, part = owner[new], part[new]
    value = np.bitwise_xor.reduceat(scan.mix(s[at]), new) if len(new) else np.zeros(0, np.uint64)
    begin = np.searchsorted(owner, np.arange(len(rows) + 1))
    # The first parts with shingles are enough: before the first that agrees, at most ``most`` differ.
    chosen = np.arange(len(owner)) - begin[owner] <= most[owner]
    owner_out, part_out, value_out = [owner[chosen]], [part[chosen]], [value[chosen]]
    for i in np.flatnonzero(np.diff(begin) <= most):  # too few parts with shingles: empty parts may be all that agree
        empty = np.setdiff1d(np.arange(parts[i]), part[begin[i] : begin[i + 1]])
        owner_out.append(np.full(len(empty), i))
        part_out.append(empty)
        value_out.append(np.zeros(len(empty), np.uint64))
    owner, part, value = map(np.concatenate, (owner_out, part_out, value_out))
    salt = scan.mix(part.astype(np.uint64) << np.uint64(8) | band[owner].astype(np.uint64))
    return rows[owner], (scan.mix(value ^ salt) >> np.uint64(16)).astype(np.int64)


def join_keys(s: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Every row's keys, and where each row's begin."""
    n = np.diff(first)
    band = np.searchsorted(_BANDS, n, "right") - 1
    own = np.flatnonzero(n > 0)
    below = np.flatnonzero((band > 0) & (n <= 100 * (_BANDS[np.maximum(band, 0)] - 1) // percent))
    rows, keys = zip(_part_keys(s, first, band[own], own, percent), _part_keys(s, first, band[below] - 1, below, percent))
    rows, keys = np.concatenate(rows), np.concatenate(keys)
    order = np.argsort(rows, kind="stable")
    return keys[order], np.searchsorted(rows[order], np.arange(len(n) + 1))


def sketches(s: np.ndarray, first: np.ndarray, percent: int) -> list[np.ndarray]:
    """Each row's sketch as 64-bit words: whether an odd number of its shingles
    fall in a cell. There are enough cells that the sketches of unrelated
    documents differ in more bits than those of linked ones can."""
    need = 3 * np.diff(first) * (100 - percent) / percent / _CELLS
    cells = np.minimum(_CELLS << np.ceil(np.log2(np.maximum(need, 1))).astype(np.int64), _MOST_CELLS)
    begin, owner = np.append(0, np.cumsum(cells)), scan.spread(first)
    cell = begin[owner] + (s & (cells[owner] - 1).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(cell, minlength=begin[-1]) & 1).astype(np.uint8)
    return np.split(np.packbits(odd).view(np.uint64), begin[1:-1] // 64)


def _near(sketch: list[np.ndarray], n: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For rows in order of size, each row but the last with: which of those
    after it may be linked to it, and in how many bits they differ, up to the
    last of like size."""
    width = np.array([len(x) for x in sketch])
    for words in np.unique(width).tolist():
        lo, hi = np.searchsorted(width, [words, words + 1]).tolist()
        end = int(np.searchsorted(n, 100 * n[hi - 1] // percent, "right"))
        cells = np.stack([np.bitwise_xor.reduce(x.reshape(-1, words), 0) for x in sketch[lo:end]])
        for i in range(lo, min(hi, len(n) - 1)):
            last = int(np.searchsorted(n, 100 * n[i] // percent, "right"))
            apart = np.bitwise_count(cells[i + 1 - lo : last - lo] ^ cells[i - lo]).sum(1, dtype=np.int64)
            yield i, apart * (100 + percent) <= (n[i + 1 : last] + n[i]) * (100 - percent), apart


def _groups(offsets: np.ndarray):
    for lo, hi in scan.row_groups(offsets, _GROUP_BYTES):
        for at in range(lo, hi, 1 << _ROW_BITS):
            yield at, min(hi, at + (1 << _ROW_BITS))


def _sketched(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Of each row its number of shingles, a hash of the set, and its keys; a
    task gives the keys of equal sets once."""

    def run(batches):
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            data, offsets = scan.utf8(batch.column(2))
            for lo, hi in _groups(offsets):
                s, first = shingle_sets(data, offsets[lo : hi + 1], size)
                n = np.diff(first)
                total = np.append(np.uint64(0), np.cumsum(scan.mix(s), dtype=np.uint64))
                same = scan.mix(total[first[1:]] - total[first[:-1]] + n.astype(np.uint64))
                fresh = np.zeros(hi - lo, bool)
                fresh[np.unique(same, return_index=True)[1]] = True
                fresh &= ~np.isin(same, seen)
                seen = np.concatenate([seen, same[fresh]])
                keys, at = join_keys(s, first, percent)
                keys = keys[np.repeat(fresh, np.diff(at))]
                at = np.append(0, np.cumsum(np.where(fresh, np.diff(at), 0))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo),
                        batch.column(1).slice(lo, hi - lo),
                        pa.array(n.astype(np.int64)),
                        pa.array(same.view(np.int64)),
                        pa.array([x.tobytes() for x in sketches(s, first, percent)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(at), pa.array(keys)),
                    ],
                    names=["id", "content", "n", "same", "sketch", "keys"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, content long, n long, same long, sketch binary, keys array<long>")


def _tree_links(node: np.ndarray, joined: np.ndarray, s: np.ndarray, first: np.ndarray, percent: int) -> tuple[list, list]:
    """Links that connect the linked documents of a group: each document's
    ``node`` with the least of those it is connected to here. Documents that
    are ``joined`` are known to be connected to one another."""
    n = np.diff(first)
    order = np.argsort(n, kind="stable")
    sketch = sketches(s, first, percent)
    sketch = [sketch[i] for i in order]
    node, n, sets, joined = node[order], n[order], [s[first[i] : first[i + 1]] for i in order], joined[order]
    label = np.where(joined, np.argmax(joined), np.arange(len(n)))
    for i, near, apart in _near(sketch, n, percent):
        close = np.flatnonzero(near & (label[i + 1 : i + 1 + len(near)] != label[i]))
        for j in close[np.argsort(apart[close], kind="stable")] + i + 1:
            if label[i] != label[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (n[i] + n[j] - both):
                    label[label == label[j]] = label[i]
    least = np.full(len(n), np.iinfo(np.int64).max)
    np.minimum.at(least, label, node)
    linked = least[label] != node
    return node[linked].tolist(), least[label][linked].tolist()


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables of whole groups and the rows of each group of two or more, from
    batches in which the rows of a group follow one another."""

    def table(parts: list[pa.RecordBatch]) -> tuple[pa.Table, list[tuple[int, int]]]:
        whole = pa.Table.from_batches(parts).combine_chunks()
        group = whole["group"].to_numpy()
        cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])).tolist()
        return whole, [(lo, hi) for lo, hi in zip(cuts, [*cuts[1:], len(group)]) if hi - lo > 1]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            group = batch.column(0).to_numpy()
            cut = int(np.searchsorted(group, group[-1], "left"))  # the last group may go on in the next batch
            if cut or (held and held[-1].column(0)[0].as_py() != group[0]):
                yield table([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
    if held:
        yield table(held)


def _with_partner(grouped: DataFrame, percent: int) -> DataFrame:
    """The members of groups whose sketch is near enough to that of another,
    unless both are ``joined``."""

    def run(batches):
        for table, groups in _whole_groups(batches):
            n, joined = table["n"].to_numpy(), table["joined"].to_numpy()
            sketch = [np.frombuffer(x, np.uint64) for x in table["sketch"].to_pylist()]
            found = np.zeros(len(n), bool)
            for lo, hi in groups:
                order = np.argsort(n[lo:hi], kind="stable")
                paired, known = np.zeros(hi - lo, bool), joined[lo:hi][order]
                for i, near, _ in _near([sketch[lo + i] for i in order], n[lo:hi][order], percent):
                    if known[i]:
                        near = near & ~known[i + 1 : i + 1 + len(near)]
                    paired[i] |= near.any()
                    paired[i + 1 : i + 1 + len(near)] |= near
                found[lo:hi][order] = paired
            kept = table.select(["group", "node", "joined", "id", "content"]).filter(pa.array(found))
            yield from kept.to_batches()

    schema = grouped.select("group", "node", "joined", "id", "content").schema
    return grouped.select("group", "node", "joined", "id", "content", "n", "sketch").mapInArrow(run, schema)


def _links(grouped: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within groups."""

    def run(batches):
        for table, groups in _whole_groups(batches):
            node, joined = table["node"].to_numpy(), table["joined"].to_numpy()
            data, offsets = scan.utf8(table["text"].chunk(0))
            a, b = [], []
            while groups:
                begin, size_now = groups[0][0], 1
                while size_now < len(groups) and offsets[groups[size_now][1]] - offsets[begin] <= 4 * _GROUP_BYTES:
                    size_now += 1
                now, groups = groups[:size_now], groups[size_now:]
                rows = offsets[begin : now[-1][1] + 1]
                parts = [shingle_sets(data, rows[lo : hi + 1], size) for lo, hi in _groups(rows)]
                s = np.concatenate([p[0] for p in parts])
                first = np.append(0, np.cumsum(np.concatenate([np.diff(p[1]) for p in parts])))
                for lo, hi in now:
                    at = first[lo - begin : hi - begin + 1]
                    found = _tree_links(node[lo:hi], joined[lo:hi], s[at[0] : at[-1]], at - at[0], percent)
                    a += found[0]
                    b += found[1]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return grouped.select("group", "node", "joined", "text").mapInArrow(run, "a long, b long")


def _compared(rows: DataFrame, member: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within the groups of ``member``, by the texts of ``rows``."""
    # Sketches alone rule out most who share a part by chance, before any text is moved.
    member = _with_partner(member.repartition("group").sortWithinPartitions("group"), percent)
    member = staged(member, "group-members")
    near = F.broadcast(id_buckets(member, "content"))
    grouped = rows.join(near, bucket(F.col("content")) == near["_bucket"], "left_semi").alias("r").join(
        member.alias("m"), F.col("r.id").eqNullSafe(F.col("m.id")) & (F.col("r.content") == F.col("m.content"))
    )
    grouped = grouped.select("m.group", "m.node", "m.joined", "r.text").repartition("group").sortWithinPartitions("group")
    return _links(grouped, size, percent)


def _blocks(shingles: Column) -> Column:
    return F.when(shingles <= BLOCK_SHINGLES, F.lit(1)).otherwise(F.ceil(2 * shingles / BLOCK_SHINGLES).cast("int"))


def _across_blocks(member: DataFrame, found: DataFrame) -> DataFrame:
    """For groups of several blocks, new groups in which all members that are
    not yet connected to their group's leader meet all others. Near copies
    mostly are connected to it, so rows grow with the group, not its square."""
    member = member.where(F.col("blocks") > 1).join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lead = member.where("leads").select("first", F.col("root").alias("lead"))
    member = member.join(lead, "first").withColumn("joined", F.col("root") == F.col("lead"))
    member = staged(member.drop("root", "lead"), "large-groups")
    apart = member.where(~F.col("joined"))
    columns = apart.groupBy("first").agg(_blocks(F.sum("n")).alias("columns"))
    member = member.join(columns, "first")
    row, column = F.pmod(F.xxhash64("node"), "blocks"), F.pmod(F.xxhash64("node"), "columns")
    # A grid: all members by row, those apart by column as well; each cell is a group.
    by_row = member.select("*", row.alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    by_column = member.where(~F.col("joined")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("row"), column.alias("column")
    ).where(F.col("row") != row)
    return by_row.unionByName(by_column).withColumn("group", F.xxhash64("first", "row", "column"))


def components(docs: DataFrame, words: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``n_shingles`` and
    ``component_id``, the least id among the documents that links lead to, its
    own included. Documents are linked if the intersection of their sets of
    shingles of ``words`` words is at least ``percent`` of the union.

    Words are what ASCII white space separates, with ASCII letters in lower
    case. A null or blank text has no shingles and no links. Repeated ids and
    rows are documents of their own; an empty table gives an empty result.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("content"), text.alias("text"))
    # Written once, so that the row numbers, the nodes of all links, are fixed.
    known = staged(
        _sketched(rows, words, percent).withColumn("node", F.monotonically_increasing_id()), "sketches", compression="zstd"
    )
    keyed = known.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    # Each document meets, in the group of the first document of each of its keys, all that share the key.
    member = keyed.join(staged(shared.select("key", "first"), "shared-keys"), "key").select("node", "first").distinct()
    # Equal sets are one node from here on, with one of the documents to stand for it.
    sets = known.select("node", "same", "id", "content", "n", "sketch")
    member = member.join(sets, "node").groupBy("first", "same").agg(F.min(F.struct("node", "id", "content", "n", "sketch")).alias("m"))
    leads = F.col("m.node") == F.col("first")
    member = member.select("first", F.col("same").alias("node"), leads.alias("leads"), "m.id", "m.content", "m.n", "m.sketch")
    member = staged(member, "groups")
    size = member.groupBy("first").agg(_blocks(F.sum("n")).alias("blocks"), F.count(F.lit(1)).alias("members"))
    size = staged(size.where(F.col("members") > 1).drop("members"), "group-sizes")
    # A group too large for one task is dealt into blocks, each with the group's first document as its leader.
    member = member.join(size, "first").withColumn("joined", F.lit(False))
    own = F.array(F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    block = F.explode(F.when(F.col("leads"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own))
    dealt = member.withColumn("block", block).withColumn("group", F.xxhash64("first", "block"))
    found = connected(_compared(rows, dealt, words, percent))
    if not size.where(F.col("blocks") > 1).isEmpty():
        more = _compared(rows, _across_blocks(member, found), words, percent)
        found = connected(found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    own = known.select("id", "n", F.when(F.col("n") > 0, F.col("same")).alias("node")).join(found, "node", "left")
    own = own.withColumn("root", F.coalesce("root", "node"))
    least = own.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("id").alias("component_id"))
    return own.join(staged(least, "components"), "root", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
