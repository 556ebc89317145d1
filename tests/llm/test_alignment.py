"""Aligned tokens against both tokenizers run on whole texts."""

import bisect
import hashlib
import os
import random
from collections import Counter

import pytest

from oncosieve.llm import alignment

SCHEMA = "doc_id long, text string, pairs string, row_no long, text_no long"


def rows():
    """Made-up texts with every kind of white space, special tokens, other scripts and text that doesn't survive."""
    rng = random.Random(4)
    parts = ["word", "Straße", " ", "  ", "\n", " \n ", "\t", " ", "　", "日本語", "it's", "<|endoftext|>", "</s>", "<0x41>",
             "123456", "é", "😀", ".", " x", "—"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += ["", None, " ", "  two", "end ", "a▁b", " ".join(["plain"] * 300), "nospace" * 200, "x" + " " * 300 + "y", texts[0]]
    return [(i, t, "clash", i, i) for i, t in enumerate(texts)] + [(None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def table():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.PieceTable(os.path.join(folder, alignment.BYTE_VOCABULARY), os.path.join(folder, alignment.PIECE_VOCABULARY))


def expected(table, rows):
    found, documents, highest = [], Counter(), Counter()
    for doc_id, text, *_ in rows:
        a = table.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = table.b.encode(text) if text else []
        spelled = (" " + (text or "")).encode()
        if b"".join(table.a_bytes[i] for i in a) != spelled or b"".join(table.b_bytes[i] for i in b) != spelled:
            a, b = [], []
        ends = []
        for ids, size in ((a, table.a_bytes), (b, table.b_bytes)):
            end, own = 0, []
            for i in ids:
                end += len(size[i])
                own.append(end)
            ends.append(own)
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in common]
        for side, ids in enumerate((a, b)):
            for i, end in zip(ids, ends[side]):
                groups[bisect.bisect_left(common, end)][side].append(str(i))
        links = Counter(
            (x, y) for i, x in enumerate(a) for j, y in enumerate(b)
            if max(([0] + ends[0])[i], ([0] + ends[1])[j]) < min(ends[0][i], ends[1][j]))
        documents.update(links.keys())
        text = ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups)
        found.append((str(doc_id), len(a), len(b), len(groups), links, hashlib.sha256(text.encode()).hexdigest() if a else ""))
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    return sorted((i, a, b, g, links.total(), sum(n for p, n in links.items() if documents[p] == highest[p[0]]),
                   sum(n * documents[p] for p, n in links.items()), sha) for i, a, b, g, links, sha in found)


@pytest.mark.parametrize("range_bytes", [7, 64, 1 << 16])
def test_alignment_matches_whole_texts(spark, table, range_bytes):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(2)
    found = alignment.cross_tokenizer_links(docs, range_bytes=range_bytes)
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == expected(table, rows())


def test_fragments_compose_in_any_order(table):
    """Byte ranges, cut also inside characters, give the same whole whichever neighbours meet first."""
    rng = random.Random(8)

    def same(one, other):
        return (one.n_a, one.n_b, one.n_groups, one.groups, one.same_bytes, one.pairs.tolist(), one.times.tolist()) == (
            other.n_a, other.n_b, other.n_groups, other.groups, other.same_bytes, other.pairs.tolist(), other.times.tolist())

    for _, text, *_ in rows():
        data = (text or "").encode()
        right = alignment.whole(table, alignment.fragment(table, data))
        for _ in range(4):
            cuts = sorted(rng.randint(0, len(data)) for _ in range(5))
            parts = [alignment.fragment(table, data[i:j]) for i, j in zip([0, *cuts], [*cuts, len(data)])]
            while len(parts) > 1:
                i = rng.randrange(len(parts) - 1)
                parts[i:i + 2] = [alignment.compose(table, parts[i], parts[i + 1])]
            assert same(alignment.whole(table, parts[0]), right)


def test_no_documents(spark):
    assert alignment.cross_tokenizer_links(spark.createDataFrame([], SCHEMA)).collect() == []
