"""Parsers for caller-record and file-name text, as built-in expressions.

Caller records carry two delimited structures: ``FORMAT`` keys paired by
position with ``SAMPLE`` values (``GT:DP:VD`` / ``0/1:320:70``) and ``INFO``
items (``k=v;flag;...``). Both are parsed with array/map expressions that stay
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oncosieve.functions.nullsafe import num

FIRST_CALLER_SUFFIX = ".vardict.vcf"
SECOND_CALLER_SUFFIX = ".mutect.vcf"


def file_name(path: Column) -> Column:
    """Last path component."""
    return F.substring_index(path, "/", -1)


def record_sample(path: Column) -> Column:
    """Sample barcode of a caller-record file: its name before the first '.'."""
    return F.substring_index(file_name(path), ".", 1)


def record_caller(path: Column) -> Column:
    """'first' for first-caller files, 'second' for second-caller files, else NULL."""
    name = file_name(path)
    return (F.when(name.endswith(FIRST_CALLER_SUFFIX), F.lit("first"))
            .when(name.endswith(SECOND_CALLER_SUFFIX), F.lit("second")))


def barcode_cut(barcode: Column) -> Column:
    """Fillout sample names carry a file suffix (``s_..._d.rg.md.bam``): cut at the first '.'."""
    return F.substring_index(barcode, ".", 1)


def format_map(fmt: Column, sample: Column) -> Column:
    """Map the i-th ':'-separated FORMAT key to the i-th SAMPLE value (NULL when missing).

    Keys and values are zipped (the shorter side padded with NULL) after
    the values are cut to the number of keys.
    """
    keys = F.split(fmt, ":")
    values = F.slice(F.split(sample, ":"), 1, F.size(keys))
    return F.map_from_entries(F.arrays_zip(keys, values))


def format_value(fmt: Column, sample: Column, key: str) -> Column:
    """Value of one FORMAT key without building the whole map."""
    return listed_value(F.split(fmt, ":"), F.split(sample, ":"), key)


def listed_value(keys: Column, values: Column, key: str) -> Column:
    """The item of ``values`` at the place that ``key`` has among ``keys``; NULL when either is missing."""
    position = F.array_position(keys, F.lit(key)).cast("int")
    return F.when(position > 0, F.get(values, position - 1))


def info_map(info: Column) -> Column:
    """INFO ``k=v;flag`` items as a map: split at the first '=', flags map to NULL.

    Empty items are skipped; a value keeps any later '='.
    """
    items = F.filter(F.split(info, ";"), lambda item: item != F.lit(""))
    entries = F.transform(
        items,
        lambda item: F.struct(
            F.substring_index(item, "=", 1).alias("key"),
            F.when(F.instr(item, "=") > 0,
                   F.substring(item, F.instr(item, "=") + 1, 1 << 30)).alias("value"),
        ),
    )
    return F.map_from_entries(entries)


def info_value(info: Column, key: str) -> Column:
    """Value of one INFO item ``key=...``; NULL when the item is absent."""
    pattern = rf"(?:^|;){key}=([^;]*)"
    return F.when(info.rlike(pattern), F.regexp_extract(info, pattern, 1))


def pair_part(pair: Column, index: int) -> Column:
    """Number at ``index`` of a 'forward,reverse' pair; NULL when missing or unreadable."""
    return num(F.get(F.split(pair, ","), index))
