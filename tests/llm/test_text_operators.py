"""Text operators against brute force on small made-up documents, odd rows included."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oncosieve.llm import (
    bit_model, common, contamination, embedding_dedup, id_files, language, licenses, line_dedup, near_documents, packing,
    repeats, run_index, scoring,
)
from oncosieve.llm.common import connected_components
from oncosieve.llm.id_coding import decode, encode
from oncosieve.llm.tokens import default_tokenizer, word_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, node string"
VOCABULARY = [f"w{i}" for i in range(300)] + ["é", "Ñandú", "x1"]


def words(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    base, passage = words(rng, 200), words(rng, 120)
    texts = [words(rng, rng.randint(1, 150)) + "\n" + words(rng, 9) for _ in range(25)]
    texts += [base, base, base.replace("w7", "w8"), base + "\nmore words here", passage + " " + texts[0],
              texts[1] + "\n" + passage, words(rng, 5000), "", None, " \n\t", "one", "one", "ONE", "123 456", "a\0b",
              texts[2]]
    out = [(i, t, "en", "s", None, "clash", "clash") for i, t in enumerate(texts)]
    return out + [(None, "no id", None, None, None, None, None), out[3], (3, "same id, other text", None, None, 0, "", "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 130), 100)}


def test_similar_documents_match_all_pairs(docs, rows, none):
    def shingles(text):
        w = re.findall("[^\x20\x09-\x0D]+", lowered(text))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(r[1]) for r in rows]
    parent = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    expected = Counter()
    for a, row in enumerate(rows):
        expected[row[0], len(sets[a]), frozenset(i for i, p in enumerate(parent) if p == parent[a] and sets[i])] += 1
    found = near_documents.similar_documents(docs).collect()
    groups = Counter(r["group"] for r in found if r["group"] is not None)
    assert sorted(groups.values()) == sorted(Counter(p for p, s in zip(parent, sets) if s).values())
    assert sorted((r["doc_id"] or -1, r["n_shingles"]) for r in found) == sorted(
        (r[0] or -1, len(s)) for r, s in zip(rows, sets))
    kept = near_documents.one_of_each(docs)
    assert kept.columns == docs.columns
    assert near_documents.similar_documents(none).count() == 0


def test_frequent_shingles_still_lead_to_each_other():
    """Sets made of frequent shingles only, at the edge of similarity, share a signature."""
    rng = np.random.default_rng(2)
    often = np.ones(1 << 10, bool)
    for n in range(3, 200):
        pool = np.unique(rng.integers(0, 1 << 63, 2 * n, dtype=np.uint64))
        rng.shuffle(pool)
        out = n // 4
        one, other = np.sort(pool[:n]), np.sort(pool[:n - out])
        assert len(np.intersect1d(near_documents.signatures(one, often), near_documents.signatures(other, often)))


def test_bitmaps_let_every_similar_pair_of_two_components_pass():
    """Near copies of sets of many sizes, across bitmap lengths; those of one component are not paired."""
    rng = np.random.default_rng(6)
    sets = []
    for n in (1, 4, 30, 900, 1300, 2700, 2800, 6000):
        base = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        sets += [np.unique(base[:n - cut]) for cut in (0, n // 8, n // 4, n // 3)]
    members = [{"node": i, "own": i % 3, "n_shingles": len(s), "parity": near_documents.parity(s)}
               for i, s in enumerate(sets)]
    found = set(near_documents.close_members(members, members))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets):
            both = len(np.intersect1d(x, y))
            similar = both and 100 * both >= 75 * (len(x) + len(y) - both)
            assert (i, j) in found or not similar or i % 3 == j % 3
            assert (i, j) not in found or i % 3 != j % 3


def test_contamination_matches_plain_search(spark, docs, rows, none):
    items = [(1, rows[26][1][:300]), (2, "ONE"), (3, None), (4, "  "), (5, " ".join(rows[0][1].split()[:12])), (5, "456")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def tokens(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    windows = {}
    for item, text in items:
        w = tokens(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    expected = set()
    for row in rows:
        w, hit, found = tokens(row[1]), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        if hit:
            expected.add((row[0], len(hit), tuple(sorted(found))))
    got = contamination.contamination(docs, benchmark)
    assert {(r["key_id"], r["n_hit"], tuple(r["items"])) for r in got.collect()} == expected
    clean = contamination.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()}.isdisjoint({e[0] for e in expected} - {3})
    assert contamination.clean_documents(docs, benchmark.limit(0)).count() == docs.count()
    assert contamination.clean_documents(none, benchmark).count() == 0


def test_repeated_passages_match_plain_search(docs, rows, none):
    seen = Counter()
    for row in rows:
        data = (row[1] or "").encode()
        seen.update(data[i:i + 400] for i in range(len(data) - 399))
    expected = Counter()
    for row in rows:
        data = (row[1] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 399):
            if seen[data[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        kept = bytes(x for x, g in zip(data, gone) if not g)
        expected[row[0], sum(gone), hashlib.sha256(kept).hexdigest()] += 1
    found = repeats.without_repeats(docs).collect()
    assert Counter((r["doc_id"], r["n_removed"], hashlib.sha256(r["kept"]).hexdigest()) for r in found) == expected
    assert repeats.without_repeats(none).count() == 0


def test_run_index_gives_longest_repeats():
    rng = random.Random(1)
    for trial in range(60):
        strings = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(1, 20))) for _ in range(rng.randint(1, 5))]
        longest, starts = run_index.repeat_lengths(strings)
        places = [(s, i) for s in range(len(strings)) for i in range(len(strings[s]))]
        for s, i in places:
            rest = [strings[t][j:] for t, j in places if (t, j) != (s, i)]
            best = max((len(os.path.commonprefix([strings[s][i:], r])) for r in rest), default=0)
            assert longest[starts[s] + i] == best


def test_lines_stay_once_at_their_earliest_place(spark, none):
    rows = [(2, "The first line.\nunique two\n\nsecond line here"), (1, "the start\nThe first line.\nsecond line hers"),
            (3, "The first line. \nThe furst line."), (4, None), (5, ""), (6, "ünïque\nunïque\nentirely new"), (7, "\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit(1))
    found = {r["doc_id"]: r["text"] for r in line_dedup.unique_lines(docs).collect()}
    assert found == {1: "the start\nThe first line.\nsecond line hers", 2: "unique two\n", 4: None, 5: "",
                     6: "ünïque\nentirely new", 7: "\n"}
    assert line_dedup.unique_lines(none).count() == 0


def test_short_lines_match_all_pairs(spark):
    """Many lines a single edit apart; a line goes if an earlier one that stays is that close, very short ones if equal."""
    rng = random.Random(8)
    lines = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(400)]

    def close(x, y):
        if x == y or min(len(x), len(y)) < 6:
            return x == y
        if len(x) == len(y):
            return sum(a != b for a, b in zip(x, y)) <= 1
        short, long = sorted((x, y), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    expected = []
    for x in lines:
        if not any(close(x, y) for y in expected):
            expected.append(x)
    docs = spark.createDataFrame([(i, "\n".join(lines[40 * i:40 * i + 40])) for i in range(10)], "doc_id long, text string")
    found = line_dedup.unique_lines(docs).orderBy("doc_id").collect()
    assert [x for r in found for x in r["text"].split("\n")] == expected


def test_lines_are_decided_alike_in_and_out_of_memory(spark):
    rng = random.Random(3)
    members = {(rng.randrange(60), i) for i in range(80) for _ in range(3)}
    taken, expected = set(), set()
    for i in range(80):
        own = {g for g, j in members if i == j}
        if own & taken:
            expected.add(i)
        else:
            taken |= own
    groups = spark.createDataFrame([(g, i, (i,)) for g, i in members], "group long, id long, first struct<line: long>")
    for in_memory in (0, 50, 1000):
        found = [r["id"] for r in line_dedup.later_members(groups, in_memory).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_numbered_and_very_short_lines_stay(spark):
    text = "And.\nUnd.\n10\n11\n12"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert line_dedup.unique_lines(docs).first()["text"] == text


def test_packing_is_whole_gapless_and_tight(docs, rows, none):
    found = packing.pack_documents(docs, most=256).collect()
    sequences, texts = {}, {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r["length"] for r in found)
    assert len(sequences) <= 1.05 * total / 256 + 1
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(default_tokenizer())
    for r in sorted(found, key=lambda r: r["piece"]):
        texts.setdefault(r["doc_id"], b"")
        texts[r["doc_id"]] += r["ids"]
    for doc_id, text, *_ in rows[:37]:
        if doc_id != 3:
            ids = plain.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
            assert texts[doc_id] == np.array(ids, "<u4").tobytes()
    assert packing.pack_documents(none).count() == 0


def test_ids_survive_coding_and_damage_is_noticed():
    rng = np.random.default_rng(3)
    for ids in ([5], [0] * 3000, list(range(5000)), rng.integers(0, 49408, 4097), np.tile(rng.integers(0, 99, 50), 99)):
        table, blocks, checks = encode(np.array(ids))
        assert decode(len(ids), table, blocks, checks).tolist() == list(ids)
    with pytest.raises(ValueError):
        decode(len(ids), table, blocks, [c + 1 for c in checks])


def test_written_ids_are_read_back_in_order(spark, docs, none, workdir):
    id_files.write_ids(docs, f"{workdir}/ids")
    starts = {(r["part"], r["segment"]): r["segment_start"] for r in id_files.segment_starts(
        spark, f"{workdir}/ids").collect()}
    found = sorted((starts[r["part"], r["segment"]] + r["start"], r["doc_id"], len(r["ids"]) // 4)
                   for r in id_files.read_ids(spark, f"{workdir}/ids").collect())
    assert len(found) == docs.count()
    assert [f[0] for f in found] == np.cumsum([0] + [f[2] for f in found])[:-1].tolist()
    assert [f[1] for f in found[1:]] == sorted(f[1] for f in found[1:]) and found[0][1] is None
    id_files.write_ids(none, f"{workdir}/none")
    assert id_files.read_ids(spark, f"{workdir}/none").count() == 0


def test_cached_words_have_the_tokenizers_own_ids():
    """Made-up strings of letters that change when lower-cased or normalised, marks and blanks."""
    rng = random.Random(1)
    parts = [*"abcXYZ.,'!?-éİIıßŒÑ0123;:\t\n  ", "’", "日", "<|endoftext|>", "\u0307", "Σ", "ς", "ﬁ", "'s", "Ａ", "½", "İ,", "İ."]
    words = word_ids(default_tokenizer())
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(
            text, add_special_tokens=False).ids, text


def test_columns_of_texts_have_the_tokenizers_own_ids():
    """Made-up texts: letters that combine or change when lower-cased, marks, blanks and missing texts."""
    rng = random.Random(2)
    parts = ["a", "The", "ɏ", "ß", "ẞ", "É", "J\u030c", "\u0301", "K", "İ", "'s", "'", "$$$", ".", ",", " ", " ", "\n", "12",
             "<|", "<|endoftext|>", "</w>", "한", "ᄀ", "ᅡ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(5_000)] + [None, ""]
    words = word_ids(default_tokenizer())
    ids, starts = words.encode_column(pa.array(texts), 7)
    for text, begin, end in zip(texts, starts[:-1], starts[1:]):
        assert ids[begin:end].tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids + [7], text
    assert [x.tolist() for x in words.encode_column(pa.array([], pa.string()), 7)] == [[], [0]]


def test_ids_waiting_for_their_places_take_two_bytes(docs):
    pieces = packing.token_pieces(docs, default_tokenizer())
    assert pieces.where("octet_length(ids) <> 2 * length").count() == 0
    large = packing.token_pieces(docs, default_tokenizer(), end_id=1 << 16)
    assert large.where("octet_length(ids) = 4 * length").count() == large.count()
    for end_id in (1, 1 << 16):
        packed = packing.pack_documents(docs, end_id=end_id).where("octet_length(ids) = 4 * length")
        assert packed.count() == pieces.count()


def test_steps_of_near_copies_are_removed_once_the_groups_are_written(docs, monkeypatch, tmp_path):
    labels = []

    def own_path(spark, label):
        labels.append(label)
        return f"{tmp_path}/{len(labels)}-{label}"

    monkeypatch.setattr(common, "scratch_path", own_path)
    assert near_documents.one_of_each(docs).count()
    assert len(labels) > 1 and [p.name for p in tmp_path.iterdir() if p.name[0] != "."] == [f"{len(labels)}-similar"]


def test_languages_of_held_out_documents(spark, sf001, docs):
    found = language.predicted_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    filters = language.fit(docs)
    odd = {r["text"]: r["lang_pred"] for r in language.identify(docs, filters, "text").collect()}
    assert odd[None] == odd[""] == odd["123 456"] == "und" and odd["one"] == "en"


def test_more_languages_than_bits_in_a_mask_word(spark):
    """Made-up languages, each with an alphabet of its own."""
    rng = random.Random(9)
    rows = []
    for i in range(150):
        letters = rng.sample("abcdefghijklmnopqrstuvwxyz", 5)
        own = ["".join(rng.choice(letters) for _ in range(5)) for _ in range(12)]
        rows += [(4 * i + j, " ".join(rng.choice(own) for _ in range(60)), f"l{i:03}") for j in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.fit(docs.where("doc_id % 4 > 0"))
    assert len(filters.languages) == 150
    found = language.identify(docs.where("doc_id % 4 = 0"), filters, "lang")
    assert found.where("lang = lang_pred").count() == 150


def test_languages_are_learned_from_all_labelled_texts(spark, monkeypatch):
    """Made-up texts of one word each, all different: each of them must be known afterwards."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, letters[i // 676] + letters[i // 26 % 26] + letters[i % 26] + "q", "xx") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for most in (1000, language.HELD_GRAMS):
        monkeypatch.setattr(language, "HELD_GRAMS", most)
        counts = language._gram_counts(docs.union(docs), F.lit(False))
        assert counts.count() == 5000 and counts.where("n = 2").count() == 5000
    found = language.identify(docs, language.fit(docs), "doc_id")
    assert found.where("lang_pred = 'xx' AND score > 0.99").count() == 5000


def test_texts_stay_unless_in_no_learned_language(spark, sf001):
    finnish = ("Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki "
               "ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.")
    texts = [(-1, finnish), (-2, "Все люди рождаются свободными и равными в своем достоинстве и правах."), (-3, "ok"),
             (-4, "12 34"), (-5, None), (-6, "日本")]
    odd = spark.createDataFrame(texts, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    found = language.in_learned_languages(labelled.union(odd))
    assert found.columns == labelled.columns
    assert {r["doc_id"] for r in found.where("doc_id < 0").collect()} == {-3, -6}
    with_letters = labelled.where(F.col("text").rlike("[A-Za-z]"))
    assert found.where("doc_id >= 0").count() >= with_letters.count()
    for label in (None, "und"):
        found = language.in_learned_languages(odd.withColumn("lang", F.lit(label).cast("string")))
        assert {r["doc_id"] for r in found.collect()} == {-1, -2, -3, -6}


def test_language_stage_allows_for_any_other_columns(spark, sf001):
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").select(
        "doc_id", "text", "lang", *[F.lit(1).alias(name) for name in ("score", "lang_pred", "__text", "document", "n", "place")])
    found = language.in_learned_languages(labelled)
    assert found.columns == labelled.columns
    assert found.count() == language.in_learned_languages(labelled.select("doc_id", "text", "lang")).count() > 0


def test_licence_notices(spark, none):
    rows = [(1, "text\nReleased under the MIT License."), (2, "LICENSED under the apache license version 2.0"),
            (3, "nothing of the kind"), (4, None), (5, ""), (6, "word " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.license_notices(docs, licenses.default_templates(spark)).collect()
    assert sorted((r["doc_id"], r["line"], r["license"], r["dice"]) for r in found) == [
        (1, 1, "MIT", 1.0), (2, 0, "Apache-2.0", 1.0)]
    assert licenses.license_notices(none, licenses.default_templates(spark)).count() == 0


def test_licence_texts_over_and_within_lines(spark):
    texts = dict(((name, len(text)), text) for name, text in licenses.TEXTS)
    full = {name: texts[max(key for key in texts if key[0] == name)] for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")}
    header = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU "
              "General Public License as published by\n# the Free Software Foundation; either version 2 of the License, "
              "or\n# (at your option) any later version.\n#\n# This program is distributed in the hope that it will be "
              "useful,\n# but WITHOUT ANY WARRANTY; without even the implied warranty of\n# MERCHANTABILITY or FITNESS "
              "FOR A PARTICULAR PURPOSE.  See the\n# GNU General Public License for more details.\n")
    rows = [(1, "Copyright 2020 Foo. Released under the MIT License."), (2, "a\n\n" + "\n".join(full["MIT"].split())),
            (3, "(c) Foo\n" + full["BSD-3-Clause"]), (4, full["BSD-2-Clause"] + "\nint x;"), (5, "\n" + header),
            (6, "x " * 3000 + "\nLicensed under\nthe MIT License. " + "y " * 3000 + "\nLicensed under CC BY 4.0."),
            (7, "the use of the software and the terms of the license " * 50),
            (8, "Énd.\nText\nLicensed under CC BY 4.0."), (9, "End.\nLicensed under CC BY 4.0.")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    found = licenses.license_notices(docs, licenses.default_templates(spark)).collect()
    assert sorted((r["doc_id"], r["line"], r["license"]) for r in found) == [
        (1, 0, "MIT"), (2, 2, "MIT"), (3, 1, "BSD-3-Clause"), (4, 0, "BSD-2-Clause"), (5, 1, "GPL-2.0"), (6, 1, "MIT"),
        (6, 3, "CC-BY-4.0"), (8, 2, "CC-BY-4.0"), (9, 1, "CC-BY-4.0")]


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 40))
    vectors = [(centers[i % 6] + 0.25 * rng.normal(size=40)).tolist() for i in range(90)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 40, [None] + [1.0] * 39, [float("nan")] * 40, [1.0, 2.0], [1.0, 2.0]]
    rows = [(i, v, None if i == 5 else i % 2) for i, v in enumerate(vectors)]
    found = {r["vec_id"]: r for r in embedding_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    for i, v, label in rows:
        links = 0
        for j, u, other in rows:
            if i != j and label is not None and label == other and v and u and len(v) == len(u) and None not in v + u:
                a, b = np.array(v), np.array(u)
                size = np.linalg.norm(a) * np.linalg.norm(b)
                if size > 0 and a @ b / size >= 0.93:
                    links += 1
                    assert found[i]["component_id"] == found[j]["component_id"]
        assert found[i]["n_links"] == links
        assert found[i]["kept"] == (found[i]["component_id"] == i)


def test_bit_probabilities_of_all_words_add_up_to_one():
    hashes = np.arange(1, 40, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    book = bit_model.CodeBook.of(hashes, np.arange(40, 1, -1), 7)
    odds = np.random.default_rng(0).normal(size=(bit_model.CONTEXTS, 1 << bit_model.SLOT_BITS))
    every = np.append(hashes, np.uint64(12345))
    logs, _ = bit_model.read(bit_model.bits(book, every, np.arange(40)), odds, bit_model.start_weights(),
                             np.arange(40), 40)
    assert abs(np.exp(logs).sum() - 1) < 1e-9


def test_model_beats_word_counts_on_held_out_text(spark, sf001, docs, none):
    found = scoring.scored_documents(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > found[1]
    assert scoring.score(docs, docs).count() == docs.count()
    assert scoring.score(none, none).count() == 0


def test_every_training_text_teaches_the_word_model(spark):
    """Made-up sentences, in an order that only the contexts know: the word counts are the same for any order."""
    rng = random.Random(4)
    rows = [(i, " ".join(f"a{n} b{n} c{n}" for n in rng.choices(range(9), k=30))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = scoring.word_counts(docs)
    hashes, n = scoring.frequent_words(counts)
    book = bit_model.CodeBook.of(hashes, n, 0)
    bits = sum(len(bit_model.bits(book, *scoring._words(pa.array([text]))).bit) for _, text in rows)
    seen = scoring.bit_counts(docs, book)
    assert seen.sum() == bits * bit_model.CONTEXTS and seen[0].any() and seen[1].any()
    assert not np.allclose(scoring.fit_weights(docs, book, seen), bit_model.start_weights(), atol=0.01)
    found = scoring.score(docs, docs).agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.6 * found[1]
