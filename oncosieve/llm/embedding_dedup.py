"""Near-duplicate embeddings by exact cosine, with most products cut short.

Vectors are scaled to length 1 and turned so that their leading dimensions carry
most of the variance (principal components). Vectors of a label are sorted by
the first of these and cut into tiles. Two vectors within the threshold lie
close on every single dimension, so only tiles with touching ranges are
compared. Within a pair of tiles, products run over the leading dimensions
first; what the rest can add is at most the product of both remainders' norms,
and pairs that cannot reach the threshold are dropped before the rest is read.

Equal vectors are compared as one and counted. A pair of tiles gives back counts
and a spanning forest of its links, never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncosieve.llm.common import connected_components, read_table, stored

COSINE = 0.93
TILE = 1024
STEP = 16
SLACK = 1e-12


def _moments(vectors: DataFrame) -> np.ndarray | None:
    """Sum of x * x' over all unit vectors: one small matrix per task, added up by place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = np.array(batch.column("unit").to_pylist(), float)
            if len(x):
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.record_batch({"place": np.arange(total.size), "value": total.reshape(-1)})

    sums = (vectors.select("unit").mapInArrow(add, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas())
    side = int(round(len(sums) ** 0.5))
    return sums["value"].to_numpy().reshape(side, side) if side else None


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """The links (a, b) that join two parts not joined before."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    out = []
    for x, y in zip(a.tolist(), b.tolist()):
        rx, ry = root(x), root(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)
            out.append((x, y))
    return out


def linked(one: np.ndarray, other: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs whose product reaches ``cosine``, leading dimensions first."""
    dims = one.shape[1]
    rest_one = np.sqrt(np.maximum(np.cumsum(one[:, ::-1] ** 2, axis=1)[:, ::-1], 0))
    rest_other = np.sqrt(np.maximum(np.cumsum(other[:, ::-1] ** 2, axis=1)[:, ::-1], 0))
    lead = min(STEP, dims)
    so_far = one[:, :lead] @ other[:, :lead].T
    if lead < dims:
        a, b = np.nonzero(so_far + np.outer(rest_one[:, lead], rest_other[:, lead]) >= cosine - SLACK)
    else:
        a, b = np.nonzero(so_far >= cosine - SLACK)
    so_far = so_far[a, b]
    for start in range(lead, dims, STEP):
        end = min(start + STEP, dims)
        so_far = so_far + np.einsum("ij,ij->i", one[a, start:end], other[b, start:end])
        bound = rest_one[a, end] * rest_other[b, end] if end < dims else 0
        keep = so_far + bound >= cosine - SLACK
        a, b, so_far = a[keep], b[keep], so_far[keep]
    reached = so_far >= cosine  # the slack only guards the bounds
    return a[reached], b[reached]


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Rows link when their labels are equal and their cosine is at least
    ``cosine``. Without a label, or with a vector that is missing, zero, or has
    missing or non-finite components, a row links with nothing. So do rows of
    different lengths. Rows that repeat a vec_id link with each other like any
    two rows.
    """
    values = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda t, x: t + x * x))
    rows = vectors.select("vec_id", "label", values.alias("values"), norm.alias("norm"))
    usable = F.col("label").isNotNull() & (F.size("values") > 0) & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    units = rows.where(usable & ~F.isnan("norm")).select(
        "vec_id", "label", F.size("values").alias("dims"), F.col("values").alias("raw"),
        F.transform("values", lambda x: x / F.col("norm")).alias("unit"))
    # One row per distinct vector; ids of equal ones are counted, not gathered.
    keyed = units.withColumn("same", F.xxhash64("label", "raw"))
    single = stored(keyed.groupBy("same", "label", "dims", "unit").agg(
        F.min("vec_id").alias("low"), F.count("*").alias("n")), "distinct-vectors")
    found = []
    for dims in [r[0] for r in single.select("dims").distinct().collect()]:
        found.append(_links(single.where(F.col("dims") == dims), cosine))
    if not found:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    counts = found[0]
    for more in found[1:]:
        counts = counts.union(more)
    counts = stored(counts, "vector-links")
    groups = connected_components(counts.where("other IS NOT NULL").select(F.col("low").alias("a"),
                                                                           F.col("other").alias("b")))
    sums = counts.where("other IS NULL").groupBy("same").agg(F.sum("n").alias("others"))
    classes = (single.join(sums, "same", "left").join(groups, single["low"] == groups["node"], "left")
               .select("same", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "low").alias("component")))
    members = keyed.select("vec_id", "same").join(classes, "same").select("vec_id", "n_links", "component")
    alone = rows.where(~F.coalesce(usable & ~F.isnan("norm"), F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component"))
    return members.union(alone).select("vec_id", "n_links", F.col("component").alias("component_id"),
                                       F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def _links(single: DataFrame, cosine: float) -> DataFrame:
    """Link counts (same, n) and spanning links (low, other) of distinct vectors of one length."""
    moments = _moments(single)
    turn = np.linalg.eigh(moments)[1][:, ::-1]

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = np.array(batch.column("unit").to_pylist(), float) @ turn
                yield pa.record_batch([batch.column("same"), batch.column("label"), batch.column("low"),
                                       batch.column("n"), pa.array(x[:, 0]), pa.array([r.tobytes() for r in x])],
                                      names=["same", "label", "low", "n", "lead", "vector"])

    label = single.schema["label"].dataType.simpleString()
    low = single.schema["low"].dataType.simpleString()
    turned = stored(single.select("same", "label", "low", "n", "unit").mapInArrow(
        rotate, f"same long, label {label}, low {low}, n long, lead double, vector binary"), "turned-vectors")
    # Tiles of a label in the order of the leading component, found from counts of its values in fine bins.
    width = 1 / 512
    bins = turned.groupBy("label", F.floor(F.col("lead") / width).alias("bin")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("label").orderBy("bin")) - F.col("rows")
    bins = bins.select("label", "bin", F.floor(before / TILE).alias("tile"), F.ceil(F.col("rows") / TILE).alias("parts"))
    tiled = (turned.withColumn("bin", F.floor(F.col("lead") / width)).join(bins, ["label", "bin"])
             .withColumn("part", F.pmod(F.xxhash64("same"), F.col("parts"))))
    tiles = stored(tiled.groupBy("label", "tile", "part").agg(
        F.min("lead").alias("from"), F.max("lead").alias("to"),
        F.collect_list(F.struct("same", "low", "n", "vector")).alias("rows"))
        .withColumn("id", F.struct("tile", "part")), "vector-tiles")
    # |x - y|**2 = 2 - 2 * cosine bounds the distance on the leading component.
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
    ids = tiles.select("label", "id", "from", "to")
    pairs = ids.alias("a").join(ids.alias("b"), "label").where(
        (F.col("a.id") <= F.col("b.id")) & (F.col("a.from") <= F.col("b.to") + reach)
        & (F.col("b.from") <= F.col("a.to") + reach)).select(
        "label", F.col("a.id").alias("id"), F.col("b.id").alias("other_id"))
    work = pairs.join(tiles.select("label", "id", "rows"), ["label", "id"]).join(
        tiles.select("label", F.col("id").alias("other_id"), F.col("rows").alias("other_rows")),
        ["label", "other_id"]).select((F.col("id") == F.col("other_id")).alias("own"), "rows", "other_rows",
                                      F.xxhash64("label", "id", "other_id").alias("dealt"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def read(rows: list) -> tuple[np.ndarray, ...]:
            return (*(np.array([r[k] for r in rows], np.int64) for k in ("same", "low", "n")),
                    np.array([np.frombuffer(r["vector"]) for r in rows]))

        for batch in batches:
            for own, rows, other_rows in zip(batch["own"], batch["rows"], batch["other_rows"]):
                (same1, low1, n1, x1), (same2, low2, n2, x2) = read(rows), read(other_rows)
                a, b = linked(x1, x2, cosine)
                if own:
                    a, b = a[a < b], b[a < b]
                counts1 = np.bincount(a, n2[b], len(n1)).astype(np.int64)
                counts2 = np.bincount(b, n1[a], len(n2)).astype(np.int64)
                yield pd.DataFrame({"same": np.concatenate((same1, same2)), "n": np.concatenate((counts1, counts2)),
                                    "low": None, "other": None}).query("n > 0")
                if links := _forest(low1[a], low2[b]):
                    yield pd.DataFrame(links, columns=["low", "other"]).assign(same=None, n=None)[
                        ["same", "n", "low", "other"]]

    # Dealt by what they are, so that a task run again deals them as before.
    return work.repartition("dealt").drop("dealt").mapInPandas(compare, "same long, n long, low long, other long")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_vectors(read_table(spark, folder, "embeddings"))
