"""Small hand-made input tables for tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import _parse_datatype_string

from oncosieve.sources.schemas import SCHEMAS

T0 = datetime(2026, 1, 5, 10, 0, 0)
T1 = datetime(2026, 2, 5, 10, 0, 0)

TUMOR = "s_C_AAAAAA_T001_d"
NORMAL = "s_C_AAAAAA_N001_d"
CALL_FILE = "/store/mafs/B1.muts.maf"


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; columns not given are NULL."""
    schema = _parse_datatype_string(SCHEMAS[name])
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def call(line: int, pos: int, **kw) -> dict:
    row = dict(Hugo_Symbol="G1", Chromosome="1", Start_Position=pos, End_Position=pos,
               Variant_Classification="Missense_Mutation", Variant_Type="SNP", Reference_Allele="A",
               Tumor_Seq_Allele1="A", Tumor_Seq_Allele2="C", Tumor_Sample_Barcode=TUMOR,
               Matched_Norm_Sample_Barcode=NORMAL, t_depth=100, t_alt_count=20, TYPE="SNV", set="VarDict",
               hotspot_whitelist=False, FILTER="PASS", batch_id="B1", source_file=CALL_FILE, line_no=line,
               file_time=T1)
    row.update(kw)
    return row


def record(line: int, pos: int, sample_values: str, info_type: str | None = "SNV", caller: str = "vardict",
           fmt: str = "VD:ALD:RD:MQ:NM", sample: str = TUMOR, batch: str = "B1", **kw) -> dict:
    info = "SOMATIC" if info_type is None else f"STATUS=StrongSomatic;SOMATIC;TYPE={info_type}"
    row = dict(CHROM="1", POS=pos, ID=".", REF="A", ALT="C", QUAL="50.0", FILTER="PASS", INFO=info,
               FORMAT=fmt, SAMPLE=sample_values, NORMAL="0", batch_id=batch,
               source_file=f"/store/vcf/{batch}/{sample}.{caller}.vcf", line_no=line, file_time=T0)
    row.update(kw)
    return row


def fillout(line: int, pos: int, role: str, alt: int, alt_for: int, barcode: str | None = None,
            ref: str = "A", alt_allele: str = "C", batch: str = "B1", **kw) -> dict:
    barcode = barcode or (TUMOR if role == "tumor" else NORMAL)
    row = dict(Tumor_Sample_Barcode=f"{barcode}.rg.md.bam", Chromosome="1", Start_Position=pos,
               Reference_Allele=ref, Tumor_Seq_Allele1=alt_allele, refcount=50, altcount=alt,
               totcount=50 + alt, totcountFor=25, refcountFor=25, altcountFor=alt_for, sample_role=role,
               batch_id=batch, source_file=f"/store/fillout/{batch}/{role}/{barcode}.fillout", line_no=line,
               file_time=T0)
    row.update(kw)
    return row


def write_folder(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every input table (empty where not given) as Parquet below ``folder``."""
    for name in SCHEMAS:
        table(spark, name, tables.get(name, [])).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def cohort():
    """Calls, caller records and fillouts of one made-up tumor/normal pair covering the filter's cases."""
    calls = [
        call(1, 100),
        call(2, 201, Variant_Type="DEL", TYPE="Deletion", Reference_Allele="AT", Tumor_Seq_Allele2="-",
             End_Position=202),
        call(3, 300, FILTER="common_variant"),
        call(4, 400, set="MuTect", FILTER="low_vaf"),
        call(5, 100),
        call(6, 500, TYPE="NA", FILTER=None),
        call(7, 600, TYPE="", set="NA"),
        call(1, 100, file_time=T0, FILTER="stale"),
        call(9, 999, file_time=T0),
    ]
    records = [
        record(1, 100, "20:0,20:5,5:60.0:1.0"),
        record(2, 100, "20:10,10:5,5:60.0:1.0"),
        record(3, 200, "20:10,10:5,5:60.0:3.5", info_type="Deletion"),
        record(4, 500, "20:0,20:5,5:60.0:1.0"),
        record(5, 600, "20:0,20:0,5:60.0:1.0"),
        record(1, 100, "x", caller="mutect", FILTER="REJECT"),
    ]
    fillouts = [
        fillout(1, 100, "tumor", 10, 0),
        fillout(2, 100, "normal", 0, 0),
        fillout(3, 201, "normal", 0, 0, ref="AT", alt_allele="-"),
        fillout(4, 400, "normal", 5, 2),
        fillout(5, 400, "normal", 0, 0),
        fillout(6, 500, "normal", 1, 0),
        fillout(7, 600, "normal", 1, 0),
        fillout(8, 600, "tumor", 4, 2),
    ]
    return calls, records, fillouts
