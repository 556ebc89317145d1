"""The record parsers agree with plain string splitting on every record of a
whole table (regular and odd-row copies)."""

import os

import pytest

from oncosieve.plans import mutation
from oncosieve.sources.tables import read_table


def caller_of(name):
    if name.endswith(".vardict.vcf"):
        return "first"
    if name.endswith(".mutect.vcf"):
        return "second"
    return None


def format_pairs(fmt, sample):
    keys, values = fmt.split(":"), sample.split(":")
    return {k: (values[i] if i < len(values) else None) for i, k in enumerate(keys)}


def info_pairs(info):
    out = {}
    for item in info.split(";"):
        if item:
            key, sep, value = item.partition("=")
            out[key] = value if sep else None
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such test folder")
    return path


def test_format_and_info_maps_equal_string_splitting(spark, folder):
    records = {(r["source_file"], r["line_no"]): r for r in read_table(spark, folder, "vcf_records").collect()}
    fmt = {(r["source_file"], r["line_no"]): r for r in mutation.vcf_format_map(spark, folder).collect()}
    info = {(r["source_file"], r["line_no"]): r for r in mutation.vcf_info_map(spark, folder).collect()}
    assert fmt.keys() == records.keys() == info.keys()
    for key, rec in records.items():
        name = os.path.basename(rec["source_file"])
        for parsed in (fmt[key], info[key]):
            assert parsed["sample"] == name.split(".")[0]
            assert parsed["caller"] == caller_of(name)
        assert fmt[key]["fmt"] == format_pairs(rec["FORMAT"], rec["SAMPLE"]), key
        assert info[key]["info"] == info_pairs(rec["INFO"]), key
