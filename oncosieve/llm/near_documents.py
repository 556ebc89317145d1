"""Exact Jaccard join of documents on word shingles, by signatures of token combinations.

A document is its set of distinct 5-word shingles. In one order of all shingles,
rare ones first, two sets that are similar enough must share part of their
prefixes. A rare shingle in common is enough of a sign; frequent ones, such as
those of a passage that thousands of documents quote, only count in twos. So a
prefix gives single signatures for its rare shingles and, where those do not
suffice, is extended and gives one signature for each two frequent shingles of
the same class. Sets that share a signature are compared; no similar two are
missed.

Large groups of near copies are never paired out. Equal sets are one node. All
nodes of a signature are first compared with a few leaders. Those that this
leaves outside the signature's largest component are then held against the
others in blocks of bounded size: first to link each with its nearest one only,
then, for what is still apart, with all. Comparisons start with parity bitmaps,
which bound the difference of two sets from below; the few pairs that pass are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.llm.common import connected_components, read_table, row_key, stored, stored_result
from oncosieve.llm.hashing import mix, shingle_sets, slices
from oncosieve.session import sized_broadcast

SLOT_BITS = 22
BLOCK_SLOTS = 1 << 14
LEADERS = 10
BITMAP_BITS = 2048  # at least; longer sets have longer ones
GROUP_BYTES = 1 << 19
KEY_BROADCAST_ROWS = 500_000

# Two sets are similar if 100 * |intersection| >= 75 * |union|: at most a quarter
# of each lies outside the other, and their difference is at most a seventh of their summed sizes.
_OUTSIDE = 4
_DIFFERENCE = 7


def slot_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each of a fixed number of hash slots.

    A task counts its documents and sends its counters in blocks; each block
    is added up as its parts arrive. The result has the same size for any input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in batches:
            for some in slices(batch):
                slots = np.concatenate([*shingle_sets(some.column("text")), np.zeros(0, np.uint64)])
                np.add.at(total, slots & np.uint64(len(total) - 1), np.uint32(1))
        yield from blocks(dict(enumerate(total.reshape(-1, BLOCK_SLOTS))))

    def blocks(held: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if held:
            yield pa.record_batch([pa.array(list(held), pa.int32()), pa.array([x.tobytes() for x in held.values()])],
                                  names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(counts, np.uint32)
                held[block] = held[block] + counts if block in held else counts
        yield from blocks(held)

    parts = docs.select("text").mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(
        add, "block int, counts binary")
    rows = sorted((r["block"], bytes(r["counts"])) for r in parts.toLocalIterator())
    if not rows:
        return np.zeros(1 << SLOT_BITS, np.uint32)
    return np.concatenate([np.frombuffer(counts, np.uint32) for _, counts in rows])


def frequent_slots(counts: np.ndarray) -> np.ndarray:
    """Slots that hold far more shingles than chance gives them: those of frequent shingles."""
    mean = counts.mean()
    return counts > mean + 3 * np.sqrt(mean) + 3


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Signatures of one sorted set; similar sets share at least one.

    Of the ``n // 4 + 1`` shingles that a prefix must be worth, each rare one
    counts in full and each frequent one if its class has come before. The
    number of classes follows the set's size by powers of two; a set near a
    lower power gives signatures for that as well.
    """
    n = len(shingles)
    outside = n // _OUTSIDE
    often = frequent[(shingles & np.uint64(len(frequent) - 1)).astype(np.int64)]
    rare, common = shingles[~often], shingles[often]
    if len(rare) > outside:
        return rare[:outside + 1]
    out = [rare]
    level = n.bit_length() - 1
    for tier in [level, level - 1] if level and 3 * n < 4 << level else [level]:
        classes = ((common >> np.uint64(SLOT_BITS)) & np.uint64((1 << max(tier - 2, 0)) - 1)).astype(np.int64)
        again = np.ones(len(common), bool)
        again[np.unique(classes, return_index=True)[1]] = False
        end = int(np.searchsorted(np.cumsum(again), outside + 1 - len(rare))) + 1
        order = np.argsort(classes[:end], kind="stable")
        token, own = common[:end][order], classes[:end][order]
        for step in range(1, len(token)):
            same = own[step:] == own[:-step]
            if not same.any():
                break
            out.append(mix(token[:-step][same] * np.uint64(0x9FB21C651E98DF25) + token[step:][same] + np.uint64(tier)))
    return np.concatenate(out)


def parity(shingles: np.ndarray) -> bytes:
    """Bit ``i`` tells whether an odd number of shingles has slot ``i``."""
    size = max(BITMAP_BITS, 1 << (3 * len(shingles) // 4).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """A lower bound on the number of shingles that only one of two sets has."""
    short, long = sorted((one, other), key=len)
    bits, size = int.from_bytes(long, "little"), 8 * len(long)
    while size > 8 * len(short):
        size //= 2
        bits = (bits >> size) ^ (bits & ((1 << size) - 1))
    return (bits ^ int.from_bytes(short, "little")).bit_count()


def _described(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Key columns, doc_id, n_shingles, node (hash of the set), parity and signatures of each document.

    A task that meets a set again leaves out its signatures.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(frequent))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.unpackbits(shared.value).astype(bool)
        seen: set[int] = set()
        for batch in batches:
            for some in slices(batch):
                sets = shingle_sets(some.column("text"))
                nodes = [int(mix(np.array([s.sum(dtype=np.uint64)])).view(np.int64)[0]) if len(s) else None
                         for s in sets]
                signs, bits = [], []
                for node, s in zip(nodes, sets):
                    known = node is None or node in seen
                    signs.append(None if known else signatures(s, often).view(np.int64))
                    bits.append(None if known else parity(s))
                    if not known and len(seen) < 1_000_000:
                        seen.add(node)
                yield pa.record_batch([*some.columns[:3], pa.array([len(s) for s in sets], pa.int64()),
                                       pa.array(nodes, pa.int64()), pa.array(bits, pa.binary()),
                                       pa.array(signs, pa.list_(pa.int64()))],
                                      names=["key_id", "key_hash", "doc_id", "n_shingles", "node", "parity",
                                             "signatures"])

    return docs.select(*row_key(docs), F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "key_id long, key_hash long, doc_id long, n_shingles long, node long, parity binary, "
                  "signatures array<long>")


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other, total = (batch.column(c).to_pylist() for c in ("parity_a", "parity_b", "total"))
            keep = [_DIFFERENCE * least_difference(x, y) <= n for x, y, n in zip(one, other, total)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                            F.col("parity").alias(f"parity_{name}"))

    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(
        "4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)").withColumn("total", F.expr("n_a + n_b"))
    near = sized.select("a", "b", "parity_a", "parity_b", "total").mapInArrow(close, "a long, b long")
    return _compared(stored(near, "near"), nodes, docs)


def _compared(near: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar, by comparing all their shingles."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                yield pa.record_batch([some.column("node"),
                                       pa.array([s.tobytes() for s in shingle_sets(some.column("text"))])],
                                      names=["node", "shingles"])

    needed = near.select(F.col("a").alias("node")).union(near.select("b")).distinct()
    # The texts of most documents aren't needed; with few keys they are left out before any shuffle.
    keys = sized_broadcast(stored(nodes.join(needed, "node").select("node", "first.*"), "keys"), KEY_BROADCAST_ROWS)
    texts = docs.select(*row_key(docs), "text").join(keys, ["key_id", "key_hash"]).select("node", "text")
    full = stored(texts.mapInArrow(sets, "node long, shingles binary").dropDuplicates(["node"]), "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("one"), batch.column("other")):
                x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= 75 * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return near.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a").join(
        full.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b").select(
        "a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _ordered(a: str, b: str) -> list:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def _star_links(members: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links of each node with a few leaders of the signatures that it has.

    A signature's leaders are the lowest nodes after flipping some bits, so all
    its nodes meet the same ones.
    """
    flips = np.random.default_rng(1).integers(-1 << 63, 1 << 63, LEADERS, dtype=np.int64).tolist()
    names = [f"leader{i}" for i in range(LEADERS)]
    leaders = members.groupBy("signature").agg(*(
        F.min(F.col("node").bitwiseXOR(F.lit(flip))).alias(name) for name, flip in zip(names, flips)))
    own = members.select("signature", "node").join(leaders, "signature").groupBy("node").agg(
        *(F.min(name).alias(name) for name in names))
    stars = own.select("node", F.explode(F.array(*(
        F.col(name).bitwiseXOR(F.lit(flip)) for name, flip in zip(names, flips)))).alias("leader"))
    return stored(_similar(stars.select(*_ordered("node", "leader")).where("a <> b").distinct(), nodes, docs), "links")


def close_members(ones: list[dict], others: list[dict], nearest: bool = False) -> Iterator[tuple[int, int]]:
    """Pairs of nodes from two blocks that are in different components and, by their bitmaps, may be similar.

    With ``nearest``, only the pair that differs least for each of ``ones`` and length of bitmap.
    """

    def by_length(members: list[dict]) -> dict[int, tuple[np.ndarray, ...]]:
        lengths: dict[int, list[dict]] = {}
        for m in members:
            lengths.setdefault(len(m["parity"]) // 8, []).append(m)
        return {words: (*(np.array([m[c] for m in some], np.int64) for c in ("node", "own", "n_shingles")),
                        np.frombuffer(b"".join(m["parity"] for m in some), np.uint64).reshape(-1, words))
                for words, some in lengths.items()}

    def folded(bits: np.ndarray, words: int) -> np.ndarray:
        return bits if bits.shape[1] == words else bits[:, :words] ^ bits[:, words:]

    right = by_length(others)
    for words, (*left, bits) in by_length(ones).items():
        # Sets of similar size have bitmaps of the same length, or one twice as long as the other.
        for length in {words // 2, words, 2 * words} & right.keys():
            node, own, n, other_bits = right[length]
            short = min(words, length)
            other_bits = folded(other_bits, short)
            for one, group, size, row in zip(*left, folded(bits, short)):
                differ = np.bitwise_count(other_bits ^ row).sum(axis=1, dtype=np.int64)
                near = (_DIFFERENCE * differ <= n + size) & (own != group) & (
                    4 * np.minimum(n, size) >= 3 * np.maximum(n, size))
                if nearest and near.any():
                    near = [np.where(near, differ / (n + size), np.inf).argmin()]
                yield from ((int(one), other) for other in node[near].tolist())


def _links_across(members: DataFrame, links: DataFrame, nodes: DataFrame, docs: DataFrame,
                  nearest: bool = False) -> DataFrame:
    """Links between nodes of a signature that ``links`` leave in different components.

    All nodes outside the signature's largest component meet all others; with
    ``nearest``, each is compared in full with the nearest of a block only.
    Blocks hold a bounded number of bytes, however many nodes a signature has.
    """
    groups = connected_components(links).select("node", F.col("component").alias("own"))
    sizes = nodes.select("node", (F.octet_length("parity") + 32).alias("size"))
    placed = stored(members.join(groups, "node", "left").join(sizes, "node").select(
        "signature", "node", F.coalesce("own", "node").alias("own"), "size"), "placed")
    mixed = placed.groupBy("signature", "own").agg(F.count("*").alias("n"), F.sum("size").alias("size")).groupBy(
        "signature").agg(F.max_by("own", F.struct("n", "own")).alias("main"), F.count("*").alias("components"),
                         F.ceil(F.sum("size") / GROUP_BYTES).alias("blocks")).where("components > 1")
    rows = placed.join(mixed, "signature").join(nodes.select("node", "n_shingles", "parity"), "node").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    member = F.struct("node", "own", "n_shingles", "parity")
    blocks = stored(rows.groupBy("signature", "block").agg(
        F.collect_list(member).alias("members"), F.collect_list(F.when(F.col("own") != F.col("main"), F.col("node")))
        .alias("apart")), "blocks")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ones, apart, others = (batch.column(c)[i].as_py() for c in ("ones", "apart", "others"))
                apart = set(apart)
                found = set(close_members([m for m in ones if m["node"] in apart], others, nearest))
                yield pa.record_batch([pa.array([max(p) for p in found], pa.int64()),
                                       pa.array([min(p) for p in found], pa.int64())], names=["a", "b"])

    near = blocks.where(F.size("apart") > 0).select("signature", "apart", F.col("members").alias("ones")).join(
        blocks.select("signature", F.col("members").alias("others")), "signature").select(
        "ones", "apart", "others").mapInArrow(close, "a long, b long").distinct()
    return _compared(stored(near, "near"), nodes, docs)


def similar_documents(docs: DataFrame) -> DataFrame:
    """Key columns, doc_id, n_shingles and group of every document.

    Documents with the same ``group`` are linked by a chain of similar ones.
    Without words a document has no group (null) and is like no other.
    """
    described = stored(_described(docs, frequent_slots(slot_counts(docs))), "described")
    nodes = stored(described.where("parity IS NOT NULL").groupBy("node").agg(
        F.min("n_shingles").alias("n_shingles"), F.min("parity").alias("parity"),
        F.min(F.struct("key_id", "key_hash")).alias("first")), "nodes")
    # Dealt by signature once, for the counts as for the join with them.
    signs = described.where("signatures IS NOT NULL").select(
        "node", F.explode("signatures").alias("signature")).repartition("signature")
    # Signatures with the same nodes say the same; two sums of hashes tell which have.
    sums = [F.sum(F.xxhash64(F.lit(seed), "node").bitwiseAND((1 << 31) - 1)).alias(f"sum{seed}") for seed in (1, 2)]
    shared = signs.groupBy("signature").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"), *sums).where("low <> high")
    shared = shared.groupBy("low", "high", "n", "sum1", "sum2").agg(F.min("signature").alias("signature"))
    members = stored(signs.join(shared.select("signature"), "signature").distinct(), "members")

    links = _star_links(members, nodes, docs)
    for nearest in (True, False):
        links = links.union(stored(_links_across(members, links, nodes, docs, nearest), "links"))
    groups = connected_components(links)
    return described.join(groups, "node", "left").select(
        "key_id", "key_hash", "doc_id", "n_shingles", F.coalesce("component", "node").alias("group"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the one with the lowest doc_id stays.

    Documents without words all stay. Of rows that repeat id and text, one stays.
    """
    found = stored_result(lambda: similar_documents(docs), "similar")
    first = found.where("group IS NOT NULL").groupBy("group").agg(
        F.min(F.struct("key_id", "key_hash")).alias("first")).select("first.*")
    keys = first.union(found.where("group IS NULL").select("key_id", "key_hash")).distinct()
    rows = docs.select(F.struct("*").alias("row"), *row_key(docs))
    return rows.join(keys, ["key_id", "key_hash"], "left_semi").dropDuplicates(["key_id", "key_hash"]).select("row.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and component of every document."""
    found = stored_result(lambda: similar_documents(read_table(spark, folder, "documents")), "similar")
    lowest = found.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    return found.join(lowest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))
