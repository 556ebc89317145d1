"""Exact copies against plain grouping by text, with documents that arrive in several turns."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oncosieve.llm import exact_copies

SCHEMA = "doc_id long, text string, digest string, place string, copies long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows():
    """Made-up texts: copies, case variants, accents that must not be lower-cased, missing and empty ones, repeated rows."""
    rng = random.Random(3)
    texts = ["Same text"] * 40 + ["SAME TEXT", "same text ", "É", "é", "", None, None, "x" * 200_000, "X" * 200_000]
    texts += [f"text {rng.randint(0, 20)}" for _ in range(40)]
    out = [(i, t, "clash", None, i) for i, t in enumerate(texts)]
    return out + [out[3], (None, "no id", None, None, None), (None, "Same text", "", "", 0), (None, "no id", None, None, None)]


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[(row[1] or "").translate(LOWER)].append(row[0])
    return sorted((str(i), str(max(ids, key=lambda n: -1 if n is None else n)), len(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids), len(groups)


def first_character(text):
    """A digest under which many different texts meet."""
    return F.substring(exact_copies.sha256(text), 1, 1)


@pytest.mark.parametrize("digest", [exact_copies.sha256, first_character])
def test_copies_match_plain_grouping_over_several_arrivals(spark, workdir, digest):
    whole = rows()
    table = f"{workdir}/documents.parquet"
    for part in (whole[:30], whole[30:]):
        spark.createDataFrame(part, SCHEMA).repartition(2).write.mode("append").parquet(table)
        groups = exact_copies.update_groups(exact_copies.document_stream(spark, workdir), f"{workdir}/state", digest)
    again = exact_copies.update_groups(exact_copies.document_stream(spark, workdir), f"{workdir}/state", digest)
    assert groups.agg(F.sum("copies")).first() == again.agg(F.sum("copies")).first() == (len(whole),)
    found = exact_copies.copies_of_documents(spark.read.parquet(table), groups, digest).collect()
    right, texts = expected(whole)
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in found) == right
    kept = [r for r in found if r["kept"]]
    assert len(kept) == texts and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_no_documents_have_no_copies(spark, workdir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    assert exact_copies.deduplicated_documents(spark, workdir).collect() == []
