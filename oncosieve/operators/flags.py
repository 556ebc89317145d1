"""Per-record evidence flags of the first caller.

Each flag is an ordered decision list in which a missing input at a test
makes the flag missing (not the fall-through value). Numbers are read from
the record text, so ``'2.5'`` compares as 2.5 and ``'NA'`` is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncosieve.functions import info_value, listed_value, null_text, num, pair_part
from oncosieve.settings import DEFAULTS, Thresholds



def mapping_quality_flag(info_type: Column, nm: Column, mq: Column,
                         t: Thresholds = DEFAULTS) -> Column:
    """LMQ: indels with many mismatches or low mapping quality are 'remove'."""
    return (F.when(info_type.isNull(), null_text())
            .when(info_type == "SNV", "ok")
            .when(nm.isNull(), null_text())
            .when(nm > t.max_mismatches, "remove")
            .when(mq.isNull(), null_text())
            .when(mq < t.min_indel_mapq, "remove")
            .otherwise("ok"))


def strand_flag(info_type: Column, vd: Column, for_alt: Column, rev_alt: Column,
                t: Thresholds = DEFAULTS) -> Column:
    """strandfilt2: with enough alternate reads, all on one strand is 'remove'."""
    return (F.when(info_type.isNull() | vd.isNull(), null_text())
            .when(vd < t.min_var_depth, "ok")
            .when(for_alt.isNull(), null_text())
            .when(for_alt == 0, "remove")
            .when(rev_alt.isNull(), null_text())
            .when(rev_alt == 0, "remove")
            .otherwise("ok"))


def refbias_flag(for_total: Column, rev_total: Column) -> Column:
    """refbias: all reads (reference plus alternate) on one strand is 'keep'."""
    return (F.when(for_total.isNull(), null_text())
            .when(for_total == 0, "keep")
            .when(rev_total.isNull(), null_text())
            .when(rev_total == 0, "keep")
            .otherwise("not"))


def refbias_fix(refbias: Column, mq: Column, t: Thresholds = DEFAULTS) -> Column:
    """refbiasfix: total-strand bias rescues only at good mapping quality."""
    return (F.when(refbias.isNull(), null_text())
            .when(refbias == "keep",
                  F.when(mq.isNull(), null_text()).when(mq > t.rescue_mapq, "keep").otherwise("not"))
            .otherwise("not"))


def with_record_flags(records: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Add the parsed evidence values and all per-record flags.

    Values come from FORMAT/SAMPLE (NM, MQ, VD, ALD, RD) and INFO (TYPE).
    """
    # Each text is split once, in a step of its own that all values read.
    split = records.withColumns({"_keys": F.split("FORMAT", ":"), "_values": F.split("SAMPLE", ":")})
    keys, values = F.col("_keys"), F.col("_values")
    split = split.withColumns({"_ald": listed_value(keys, values, "ALD"), "_rd": listed_value(keys, values, "RD")})
    out = split.withColumns({
        "info_TYPE": info_value(F.col("INFO"), "TYPE"),
        "NM": num(listed_value(keys, values, "NM")),
        "MQ": num(listed_value(keys, values, "MQ")),
        "VD": num(listed_value(keys, values, "VD")),
        "forA": pair_part(F.col("_ald"), 0),
        "revA": pair_part(F.col("_ald"), 1),
        "forR": pair_part(F.col("_rd"), 0),
        "revR": pair_part(F.col("_rd"), 1),
    }).drop("_keys", "_values", "_ald", "_rd")
    out = out.withColumns({
        "fortot": F.col("forA") + F.col("forR"),
        "revtot": F.col("revA") + F.col("revR"),
        "LMQ": mapping_quality_flag(F.col("info_TYPE"), F.col("NM"), F.col("MQ"), t),
        "strandfilt2": strand_flag(F.col("info_TYPE"), F.col("VD"), F.col("forA"), F.col("revA"), t),
    })
    out = out.withColumn("refbias", refbias_flag(F.col("fortot"), F.col("revtot")))
    return out.withColumn("refbiasfix", refbias_fix(F.col("refbias"), F.col("MQ"), t))
