"""Null-aware helpers and record parsers on hand-written values."""

from pyspark.sql import functions as F

from oncosieve.functions import (
    barcode_cut, format_map, format_value, info_map, info_value, is_member, num, pair_part,
    paste_key, r_ifelse, record_caller, record_sample, str_c_key,
)


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_r_ifelse_null_test_is_null(spark):
    df = spark.createDataFrame([(None,), (True,), (False,)], "b boolean")
    got = [r["r"] for r in df.select(r_ifelse(F.col("b"), F.lit("yes"), F.lit("no")).alias("r")).collect()]
    assert got == [None, "yes", "no"]


def test_membership_is_never_null(spark):
    df = spark.createDataFrame([(None,), ("AMP",), ("GAIN",)], "c string")
    got = [r["r"] for r in df.select(is_member(F.col("c"), ["AMP", "HOMDEL"]).alias("r")).collect()]
    assert got == [False, True, False]


def test_numbers_from_text(spark):
    df = spark.createDataFrame([("2.5",), ("NA",), ("NaN",), ("60.0",), (None,), ("",)], "x string")
    assert [r["r"] for r in df.select(num(F.col("x")).alias("r")).collect()] == [2.5, None, None, 60.0, None, None]


def test_paste_writes_missing_as_na_and_str_c_propagates(spark):
    df = spark.createDataFrame([("a", None, 3)], "a string, b string, c int")
    row = df.select(paste_key(F.col("a"), F.col("b"), F.col("c")).alias("p"),
                    str_c_key(F.col("a"), F.col("b"), sep=":").alias("s"),
                    str_c_key(F.col("a"), F.col("c"), sep=":").alias("t")).first()
    assert (row["p"], row["s"], row["t"]) == ("a;NA;3", None, "a:3")


def test_format_map_pads_missing_values(spark):
    df = spark.createDataFrame([("GT:DP:VD:ALD", "0/1:30")], "f string, s string")
    row = df.select(format_map(F.col("f"), F.col("s")).alias("m"),
                    format_value(F.col("f"), F.col("s"), "DP").alias("dp"),
                    format_value(F.col("f"), F.col("s"), "VD").alias("vd"),
                    format_value(F.col("f"), F.col("s"), "XX").alias("xx")).first()
    assert row["m"] == {"GT": "0/1", "DP": "30", "VD": None, "ALD": None}
    assert (row["dp"], row["vd"], row["xx"]) == ("30", None, None)


def test_info_map_flags_equals_and_empty_items(spark):
    df = spark.createDataFrame([("A=1;SOMATIC;;B=x=y;TYPE=",)], "i string")
    row = df.select(info_map(F.col("i")).alias("m"), info_value(F.col("i"), "TYPE").alias("t"),
                    info_value(F.col("i"), "B").alias("b"), info_value(F.col("i"), "C").alias("c")).first()
    assert row["m"] == {"A": "1", "SOMATIC": None, "B": "x=y", "TYPE": ""}
    assert (row["t"], row["b"], row["c"]) == ("", "x=y", None)


def test_pair_parts(spark):
    df = spark.createDataFrame([("3,4",), ("5",), ("NA,2",), (None,)], "p string")
    got = [(r["a"], r["b"]) for r in df.select(pair_part(F.col("p"), 0).alias("a"),
                                                pair_part(F.col("p"), 1).alias("b")).collect()]
    assert got == [(3.0, 4.0), (5.0, None), (None, 2.0), (None, None)]


def test_names_from_paths(spark):
    df = spark.createDataFrame([("/v/B1/s_C_1_T001_d.vardict.vcf",), ("/v/B1/s_C_1_T001_d.mutect.vcf",),
                                ("/v/B1/s_C_1_T001_d.other.vcf",)], "p string")
    got = [(r["s"], r["c"]) for r in df.select(record_sample(F.col("p")).alias("s"),
                                                record_caller(F.col("p")).alias("c")).collect()]
    assert got == [("s_C_1_T001_d", "first"), ("s_C_1_T001_d", "second"), ("s_C_1_T001_d", None)]
    assert one(spark, barcode_cut(F.col("x")), value="s_C_1_N001_d.rg.md.bam") == "s_C_1_N001_d"


def test_shuffle_partitions_follow_input_size():
    from oncosieve.session import shuffle_partitions_for
    assert shuffle_partitions_for(10 << 20) == 200
    assert shuffle_partitions_for(20 << 40) == 20_480
    assert shuffle_partitions_for(100 << 40) == 100_000
    assert shuffle_partitions_for(1000 << 20, partition_bytes=100 << 20, minimum=1) == 10
