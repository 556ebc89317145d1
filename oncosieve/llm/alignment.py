"""Which tokens of one tokenizer cover the same text as which tokens of another.

A byte-level vocabulary (A) and a piece vocabulary (B) cut the same bytes in
different places. Wherever tokens of both end together, a group closes: a few A
tokens over the same bytes as a few B tokens. Within a group, an A and a B token
are linked when their bytes overlap. Counted over the corpus, the links say which
B token stands for an A token.

Neither tokenizer joins text across a single space before a word, so any byte
range of a text can be worked on alone. It yields the text before its first such
space, the groups of all that lies between, and the text after its last one.
Putting two neighbours together closes the text between them. How neighbours are
paired up doesn't matter, so the ranges of a very long text are spread over
tasks and put together level by level.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.llm.common import read_table, stored
from oncosieve.llm.hashing import slices
from oncosieve.session import sized_broadcast

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
RANGE_BYTES = 1 << 16
FAN_IN = 16
CACHED_PIECES = 300_000
BROADCAST_PAIRS = 2_000_000

# A space after anything but a space, before a character that is surely no white space.
_CUT = re.compile(rb"(?<=[^ ]) (?=[^\x00-\x20\xC2\xE1-\xE3])")


def _byte_level_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PieceTable:
    """Aligned tokens of every piece of text seen so far, each worked out once."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        letters = _byte_level_letters()
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.b = SentencePieceProcessor(model_file=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                        for p in pieces]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes)]
        self.clear()

    def clear(self) -> None:
        self.place: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 3), np.int64)  # A tokens, B tokens, groups; -1 where the bytes differ
        self.pairs = np.zeros(0, np.int64)
        self.first_pair = np.zeros(1, np.int64)

    def learn(self, pieces: list[bytes]) -> None:
        """Tokens and links of new pieces; each begins after a space that belongs to it."""
        texts = [p.decode(errors="replace") for p in pieces]
        a = [e.ids for e in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        b = self.b.encode(texts, num_threads=1)
        if self._spell(a, b, b" " + b" ".join(pieces)):
            self._add(pieces, a, b)
            return
        same = [self._spell([x], [y], b" " + piece) for piece, x, y in zip(pieces, a, b)]
        self._add([p for p, ok in zip(pieces, same) if ok], *([x for x, ok in zip(ids, same) if ok] for ids in (a, b)))
        for piece in (p for p, ok in zip(pieces, same) if not ok):
            self.place[piece] = len(self.groups)
            self.groups.append("")
            self.counts = np.concatenate((self.counts, [[-1, 0, 0]]))
            self.first_pair = np.concatenate((self.first_pair, self.first_pair[-1:]))

    def _spell(self, a: list[list[int]], b: list[list[int]], data: bytes) -> bool:
        return all(b"".join([tokens[i] for ids in side for i in ids]) == data
                   for side, tokens in ((a, self.a_bytes), (b, self.b_bytes)))

    def _add(self, pieces: list[bytes], *sides: list[list[int]]) -> None:
        """Align pieces that both sides spell, all in one go: pieces end where tokens of both sides do."""
        if not pieces:
            return
        counts = [np.fromiter(map(len, side), np.int64, len(side)) for side in sides]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(sides, counts))
        end_a, end_b = (np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b)))
        piece_end = np.cumsum([len(p) + 1 for p in pieces])
        # Between two neighbouring token ends, of either side, lie the bytes that one pair of tokens shares.
        ends = np.union1d(end_a, end_b)
        pairs = a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)]
        closing = np.intersect1d(end_a, end_b, assume_unique=True)
        to_a, to_b = np.searchsorted(end_a, closing) + 1, np.searchsorted(end_b, closing) + 1
        from_a, from_b = np.concatenate(([0], to_a[:-1])), np.concatenate(([0], to_b[:-1]))
        single = (to_a - from_a == 1) & (to_b - from_b == 1)
        kinds, kind = np.unique(a[from_a] << 32 | b[from_b], return_inverse=True)
        names = [f"{pair >> 32}|{pair & 0xFFFFFFFF}" for pair in kinds.tolist()]
        groups = [names[k] for k in kind.tolist()]
        for i in np.flatnonzero(~single).tolist():
            groups[i] = (f"{','.join(map(str, a[from_a[i]:to_a[i]].tolist()))}|"
                         f"{','.join(map(str, b[from_b[i]:to_b[i]].tolist()))}")
        group_end = np.searchsorted(closing, piece_end) + 1
        n_groups = np.diff(group_end, prepend=0)
        self.place.update(zip(pieces, range(len(self.groups), len(self.groups) + len(pieces))))
        self.groups += [";".join(groups[i:j]) for i, j in zip((group_end - n_groups).tolist(), group_end.tolist())]
        self.counts = np.concatenate((self.counts, np.stack([*counts, n_groups], 1)))
        self.first_pair = np.concatenate((self.first_pair, len(self.pairs) + np.searchsorted(ends, piece_end) + 1))
        self.pairs = np.concatenate((self.pairs, pairs))


@lru_cache(maxsize=1)
def _table(byte_tokenizer: str, piece_model: str) -> PieceTable:
    return PieceTable(byte_tokenizer, piece_model)


@dataclass
class Closed:
    """Counts, groups and links of a stretch of text between two cuts."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    same_bytes: bool = True
    groups: str = ""
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def close(table: PieceTable, texts: list[list[bytes]]) -> list[Closed]:
    """One result for each list of whole pieces."""
    if len(table.place) > CACHED_PIECES:
        table.clear()
    if new := list({p for pieces in texts for p in pieces if p not in table.place}):
        table.learn(new)
    places = [np.array([table.place[p] for p in pieces], np.int64) for pieces in texts]
    counts, first, pairs = table.counts, table.first_pair, table.pairs
    out = []
    for own in places:
        if not len(own):
            out.append(Closed())
            continue
        n = counts[own]
        kinds, repeats = np.unique(own, return_counts=True)
        lengths = first[kinds + 1] - first[kinds]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        found, where = np.unique(pairs[np.repeat(first[kinds], lengths) + inside], return_inverse=True)
        times = np.bincount(where, np.repeat(repeats, lengths), len(found)).astype(np.int64)
        out.append(Closed(*n.sum(0).tolist(), bool(n[:, 0].min() >= 0), ";".join([table.groups[i] for i in own.tolist()]),
                          found, times))
    return out


def together(parts: Iterable[Closed]) -> Closed:
    """Neighbouring stretches, in order, as one."""
    parts = list(parts)
    found, where = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    times = np.bincount(where, np.concatenate([p.times for p in parts]), len(found)).astype(np.int64)
    return Closed(sum(p.n_a for p in parts), sum(p.n_b for p in parts), sum(p.n_groups for p in parts),
                  all(p.same_bytes for p in parts), ";".join(p.groups for p in parts if p.groups), found, times)


@dataclass
class Fragment:
    """A byte range: open text, then, if it was cut anywhere, closed groups and open text again."""

    before: bytes
    closed: Closed | None = None
    after: bytes = b""


def fragment(table: PieceTable, data: bytes) -> Fragment:
    first, *inner = _CUT.split(data)
    if not inner:
        return Fragment(first)
    return Fragment(first, close(table, [inner[:-1]])[0], inner[-1])


def compose(table: PieceTable, left: Fragment, right: Fragment) -> Fragment:
    """Two neighbours as one; associative, with an empty range as its neutral element."""
    if left.closed is None and right.closed is None:
        return fragment(table, left.before + right.before)
    if left.closed is None:
        first, *inner = _CUT.split(left.before + right.before)
        return Fragment(first, together([close(table, [inner])[0], right.closed]), right.after)
    inner = _CUT.split(left.after + right.before)
    if right.closed is None:
        return Fragment(left.before, together([left.closed, close(table, [inner[:-1]])[0]]), inner[-1])
    return Fragment(left.before, together([left.closed, close(table, [inner])[0], right.closed]), right.after)


def whole(table: PieceTable, only: Fragment) -> Closed:
    """The range as a whole text: its ends are cuts too."""
    if only.closed is None:
        return close(table, [_CUT.split(only.before) if only.before else []])[0]
    ends = close(table, [[only.before], [only.after]])
    return together([ends[0], only.closed, ends[1]])


_CLOSED = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
                     ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
_CLOSED_SQL = "n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"
_OPEN = pa.schema([("text_no", pa.int64()), ("range_no", pa.int64()), ("before", pa.binary()), ("cut", pa.bool_()),
                   ("after", pa.binary()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                   ("same_bytes", pa.bool_()), ("groups", pa.string()), ("pairs", pa.list_(pa.int64())),
                   ("times", pa.list_(pa.int64()))])
_OPEN_SQL = ("text_no long, range_no long, before binary, cut boolean, after binary, n_a long, n_b long, n_groups long, "
             "same_bytes boolean, groups string, pairs array<long>, times array<long>")


def _result(c: Closed) -> tuple:
    if not c.same_bytes or not c.n_a:
        return 0, 0, 0, "", [], []
    return c.n_a, c.n_b, c.n_groups, hashlib.sha256(c.groups.encode()).hexdigest(), c.pairs, c.times


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _packed(text_no: int, range_no: int, f: Fragment) -> tuple:
    c = f.closed or Closed()
    return (text_no, range_no, f.before, f.closed is not None, f.after, c.n_a, c.n_b, c.n_groups, c.same_bytes, c.groups,
            c.pairs, c.times)


def _unpacked(row: dict) -> Fragment:
    closed = Closed(row["n_a"], row["n_b"], row["n_groups"], row["same_bytes"], row["groups"],
                    np.array(row["pairs"], np.int64), np.array(row["times"], np.int64))
    return Fragment(row["before"], closed if row["cut"] else None, row["after"])


def _long_texts(texts: DataFrame, vocabularies: tuple[str, str], range_bytes: int) -> DataFrame:
    """Results of texts of several ranges each, put together over tasks level by level."""
    numbered = texts.withColumn("text_no", F.monotonically_increasing_id())
    ranges = stored(numbered.select(
        "doc_id", "text_no", F.col("text").cast("binary").alias("data"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.octet_length("text") - 1) / range_bytes))).alias("range_no"),
    ).select("doc_id", "text_no", "range_no", F.substring("data", (F.col("range_no") * range_bytes + 1).cast("int"),
                                                           F.lit(range_bytes)).alias("data")), "text-ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(*vocabularies)
        for batch in batches:
            for row in batch.to_pylist():
                yield _rows([_packed(row["text_no"], row["range_no"], fragment(table, row["data"]))], _OPEN)

    def join(group: pa.Table) -> pa.Table:
        table = _table(*vocabularies)
        rows = sorted(group.to_pylist(), key=lambda r: r["range_no"])
        joined = _unpacked(rows[0])
        for row in rows[1:]:
            joined = compose(table, joined, _unpacked(row))
        return pa.Table.from_batches([_rows([_packed(rows[0]["text_no"], rows[0]["range_no"] // FAN_IN, joined)], _OPEN)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(*vocabularies)
        for batch in batches:
            for row in batch.to_pylist():
                done = _rows([_result(whole(table, _unpacked(row)))], _CLOSED)
                yield pa.record_batch([pa.array([row["text_no"]], pa.int64()), *done.columns],
                                      names=["text_no", *_CLOSED.names])

    parts = stored(ranges.select("text_no", "range_no", "data").repartition("text_no", "range_no")
                   .mapInArrow(cut, _OPEN_SQL), "text-fragments")
    while parts.agg(F.max("range_no")).first()[0]:
        up = F.floor(F.col("range_no") / FAN_IN)
        parts = stored(parts.groupBy("text_no", up.alias("above")).applyInArrow(join, _OPEN_SQL), "text-fragments")
    ids = ranges.where("range_no = 0").select("doc_id", "text_no")
    return ids.join(parts.mapInArrow(finish, f"text_no long, {_CLOSED_SQL}"), "text_no").drop("text_no")


def aligned_texts(docs: DataFrame, byte_tokenizer: str | None = None, piece_model: str | None = None,
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Each document's tokens in both vocabularies, aligned.

    Returns doc_id, n_a, n_b, n_groups, groups_sha256, pairs and times: the
    different links (A id times 2**32 plus B id) and how often each occurs.
    Texts that are missing or empty, or whose tokens don't spell a space and the
    text in both vocabularies, have no tokens: zeros, '' and no links. Repeated
    rows give a row each. Other columns are not read.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    vocabularies = (byte_tokenizer or os.path.join(folder, BYTE_VOCABULARY),
                    piece_model or os.path.join(folder, PIECE_VOCABULARY))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(*vocabularies)
        for batch in batches:
            for some in slices(batch):
                texts = [_CUT.split(t) if t else [] for t in some.column("text").cast(pa.binary()).to_pylist()]
                done = _rows([_result(c) for c in close(table, texts)], _CLOSED)
                yield pa.record_batch([some.column("doc_id"), *done.columns], names=["doc_id", *_CLOSED.names])

    return texts.where(~is_long).mapInArrow(align, f"doc_id long, {_CLOSED_SQL}").unionByName(
        _long_texts(texts.where(is_long), vocabularies, range_bytes))


def linked_documents(aligned: DataFrame) -> DataFrame:
    """Every linked pair of ids with the number of documents that hold it, and the highest number of its A id.

    Returns pair, a_id, b_id, documents, highest.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = counts.withColumns({"a_id": F.shiftright("pair", 32), "b_id": F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))})
    best = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    return counts.join(best, "a_id").select("pair", "a_id", "b_id", "documents", "highest")


def cross_tokenizer_links(docs: DataFrame, byte_tokenizer: str | None = None, piece_model: str | None = None,
                          range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``aligned_texts`` without its lists, but with how usual each document's links are in the whole corpus.

    Adds n_links, n_best (links that no other B id has more often with that A
    id) and count_sum (documents that hold the link, summed over links).
    """
    aligned = stored(aligned_texts(docs, byte_tokenizer, piece_model, range_bytes)
                     .withColumn("row_no", F.monotonically_increasing_id()), "aligned-texts")
    counts = sized_broadcast(stored(linked_documents(aligned), "linked-pairs").select("pair", "documents", "highest"),
                             BROADCAST_PAIRS)
    links = aligned.select("row_no", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row_no", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(counts, "pair").groupBy("row_no").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("documents") == F.col("highest"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row_no", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, none).alias(c) for c in ("n_links", "n_best", "count_sum")],
        "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of two tokenizers over every document, with the corpus-wide standing of its links."""
    return cross_tokenizer_links(read_table(spark, folder, "documents"))
