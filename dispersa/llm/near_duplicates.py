"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its five-word shingles.  Its signature has 32 MinHash
slots of 16 bits, cut into 8 chunks of 4.  Two signatures that differ in at
most 15 slots have, by the pigeonhole principle, a chunk that differs in at
most one slot.  So every document is listed under each chunk with each single
slot left out, and all pairs within the signature distance share a list.
At the similarity threshold of 0.75 a pair is missed with probability 2e-5.

Lists are never expanded into all their pairs.  Documents of equal shingle
sets count as one.  In two rounds every list compares its members with a
single one of them, which joins large groups of copies.  Where a list then
still holds several components, tasks count the shingles that its documents
share, in blocks, and report one link for each two components that meet.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.components import components
from dispersa.llm.shingles import mix, random_words, shingle_sets
from dispersa.llm.stored import numbered, stored

SIMILARITY_PERCENT = 75
CHUNKS = 8
CHUNK_SLOTS = 4
SLOTS = CHUNKS * CHUNK_SLOTS

# Members of a list that one task compares with as many others.
BLOCK_MEMBERS = 1000
PIVOT_ROUNDS = 2
PIVOTS = 8

_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = random_words(5, SLOTS)
    for batch in batches:
        for first, sets in shingle_sets(batch.column("text")):
            sizes = np.array([len(s) for s in sets])
            sums = np.zeros((2, len(sets)), np.uint64)
            slots = np.zeros((len(sets), SLOTS), np.uint16)
            full = np.flatnonzero(sizes)
            if len(full):
                hashes = np.concatenate(sets)
                at = (np.cumsum(sizes) - sizes)[full]
                sums[0, full] = np.add.reduceat(hashes, at)
                sums[1, full] = np.add.reduceat(mix(hashes), at)
                high = (hashes >> np.uint64(32)).astype(np.uint32)
                for k, f in enumerate(factors.tolist()):
                    ranks = (high ^ np.uint32(f >> 32)) * np.uint32(f & 0xFFFFFFFF)
                    slots[full, k] = mix(np.minimum.reduceat(ranks, at).astype(np.uint64)) & np.uint64(0xFFFF)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, len(sets)), pa.array(sizes.astype(np.int64)),
                pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                pa.array([row.tobytes() for row in slots], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every signature under the lists of its chunks, one slot left out in turn."""
    for batch in batches:
        if not batch.num_rows:
            continue
        slots = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        slots = slots.reshape(-1, CHUNKS, CHUNK_SLOTS).astype(np.uint64)
        ids = batch.column("doc_id")
        for chunk in range(CHUNKS):
            for out in range(CHUNK_SLOTS):
                rest = [s for s in range(CHUNK_SLOTS) if s != out]
                key = np.full(len(slots), chunk * CHUNK_SLOTS + out, np.uint64)
                for s in rest:
                    key = (key << np.uint64(16)) | slots[:, chunk, s]
                yield pa.RecordBatch.from_arrays([ids, pa.array(mix(key).view(np.int64))], ["doc_id", "list"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in shingle_sets(batch.column("text")):
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, len(sets)),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc_id", "shingles"])


def _meeting_components(key, table):
    """Links between different components within one pair of blocks of a list.

    Documents outside the largest component are compared with all others
    through the shingles they share; each reports one link per component.
    """
    _, low, high = (k.as_py() for k in key)
    ids, component = table["doc_id"].to_numpy(), table["component"].to_numpy()
    block, lists = table["block"].to_numpy(), table["marks"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    marks = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(marks, kind="stable")
    holders, marks_in_order = rows[order], marks[order]
    _, place, members = np.unique(component, return_inverse=True, return_counts=True)
    border = np.cumsum(sizes) - sizes
    found = []
    for row in np.flatnonzero(place != members.argmax()).tolist():
        own = marks[border[row]:border[row] + sizes[row]]
        first = np.searchsorted(marks_in_order, own, "left")
        many = np.searchsorted(marks_in_order, own, "right") - first
        at = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        shared = np.bincount(holders[at], minlength=len(ids))
        alike = 100 * shared >= SIMILARITY_PERCENT * (sizes + sizes[row] - shared)
        alike &= (place != place[row]) & ((low == high) | (block != block[row]))
        _, one = np.unique(place[alike], return_index=True)
        found += [(min(ids[row], other), max(ids[row], other)) for other in ids[alike][one]]
    found = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a") \
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("sa", "sb")).alias("shared"),
                         (F.size("sa") + F.size("sb")).alias("total"))
    return shared.where(100 * F.col("shared") >= SIMILARITY_PERCENT * (F.col("total") - F.col("shared"))) \
        .select("a", "b")


def _spanning(links: DataFrame) -> DataFrame:
    """Fewer links that join the same documents: each ``a``, and all it is linked with, to the smallest of these.

    A document is linked with at most one pivot in each of its lists, so its
    array is short.  Large groups share most of their pivots, so about one or two
    links for each member remain.
    """
    near = links.groupBy("a").agg(F.collect_set("b").alias("pivots"))
    return near.select(F.explode(F.array_union(F.array("a"), "pivots")).alias("a"), F.array_min("pivots").alias("b")) \
        .where(F.col("a") != F.col("b")).distinct()


def _open_lists(members: DataFrame, found: DataFrame) -> DataFrame:
    """``(list, doc_id, component)`` of the lists whose members lie in different components."""
    placed = stored(members.join(found, F.col("doc_id") == F.col("id"), "left").select(
        "list", "doc_id", F.coalesce("component", "doc_id").alias("component")), "list-components")
    split = placed.groupBy("list").agg(F.min("component").alias("lo"), F.max("component").alias("hi")) \
        .where(F.col("lo") != F.col("hi")).select("list")
    return stored(placed.join(split, "list"), "open-lists")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per document.

    Documents are linked when their shingle sets are at least 75% alike;
    ``component_id`` is the smallest id reachable by links and ``kept`` marks
    that document.  A text that is null or has no words has no shingles and is
    linked with nothing, and so is a row without an id.  Rows that repeat an
    id count as one document with several texts.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures, _SIGNED), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    usable = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stored(usable.groupBy(*same).agg(F.min("doc_id").alias("doc_id"),
                                               F.first("signature").alias("signature")), "shingle-sets")
    listed = classes.select("doc_id", "signature").mapInArrow(_lists, "doc_id long, list long")
    shared = listed.groupBy("list").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")) \
        .where(F.col("first") != F.col("last")).select("list")
    members = stored(listed.join(stored(shared, "shared-lists"), "list"), "list-members")
    sets = stored(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text")
                  .mapInArrow(_sets, "doc_id long, shingles array<long>"), "candidate-sets")

    placed = members.select("list", "doc_id", F.col("doc_id").alias("component"))
    links = found = None
    for turn in range(PIVOT_ROUNDS):
        # The lists of a large group agree on a few members, so its pairs stay few.
        order = F.xxhash64(F.lit(turn), F.pmod("list", F.lit(PIVOTS)), "doc_id")
        pivots = placed.groupBy("list").agg(F.min(F.struct(order, "doc_id", "component")).alias("pivot"))
        pairs = placed.join(stored(pivots, "pivots"), "list").where(F.col("component") != F.col("pivot.component")) \
            .groupBy(F.least("doc_id", "pivot.doc_id").alias("low"), F.greatest("doc_id", "pivot.doc_id").alias("high")) \
            .agg(F.min(F.struct("doc_id", F.col("pivot.doc_id").alias("pivot"))).alias("pair")) \
            .select(F.col("pair.doc_id").alias("a"), F.col("pair.pivot").alias("b"))
        new = stored(_spanning(_linked(pairs, sets)), "pivot-links")
        links = new if links is None else links.unionByName(new)
        found = components(links, "a", "b")
        placed = _open_lists(members, found)

    sizes = placed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    # Half of each hash is enough to find links: a chance match can only add a candidate.
    marks = sets.select("doc_id", F.transform("shingles", lambda x: F.shiftright(x, 32).cast("int")).alias("marks"))
    blocks = placed.join(sizes, "list").join(marks, "doc_id") \
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rest = blocks.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")) \
        .select("list", "low", "high", "doc_id", "component", "block", "marks") \
        .groupBy("list", "low", "high").applyInArrow(_meeting_components, "a long, b long").distinct()
    more = stored(_linked(stored(rest, "meeting-components"), sets), "other-links")
    if not more.isEmpty():
        found = components(links.unionByName(more), "a", "b")

    groups = stored(classes.select(*same, F.col("doc_id").alias("id")).join(found, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component")), "components")
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every group of near copies, all columns kept.

    The row with the smallest id stays, one without an id only if there is no
    other.  Rows are compared one by one, so repeated rows and copies without
    an id go too.  Null, empty and wordless texts are no copies of each other.
    """
    rows, row = numbered(documents)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(
        F.col("doc_id").alias("member"), "component_id")
    ids = rows.select(F.col(row).alias("member"), F.col("doc_id").alias("id"))
    first = groups.join(ids, "member").groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("none"), "id", "member")).alias("first"))
    return rows.join(first.select(F.col("first.member").alias(row)), row, "left_semi").select(*documents.columns)
