"""Readers for the raw delivery files, producing the input tables.

* call files (MAF): tab-separated with a header, optional ``#`` lines before
  it, no quoting; every known column is cast to its declared type, unknown
  columns pass through as text. Each file is read by its own header. Empty
  fields stay empty text; only the literal ``NA`` means missing.
* fillouts as the counting tool writes them: counts known by place.
* caller records (VCF): header lines skipped, 11 fixed columns.
* fillouts, gene-level calls, segments, call lookup, gene targets:
  tab-separated with a header; dotted names (``tcn.em``) become ``tcn_em``.
* pairing files: headerless N, T columns.
* fit reports: text lines.
* gene annotation: a JSON array snapshot.

Every reader adds ``source_file`` (full path), ``line_no`` (an order key that
follows the line order inside each file) and, where the batch is encoded in
the path, ``batch_id``. No file is read whole into one task: the line order
key comes from the split offset plus the row position inside the split.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, _parse_datatype_string

from oncosieve.session import sized_broadcast
from oncosieve.sources.schemas import SCHEMAS

NO_NULL_TEXT = "\u0001"
ROWS_PER_SPLIT_BOUND = 1 << 24
VCF_COLUMNS = ("CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT", "SAMPLE", "NORMAL")


def _tsv(spark: SparkSession, header: bool):
    return (spark.read.option("sep", "\t").option("header", header).option("comment", "#")
            .option("quote", "").option("escape", "").option("nullValue", NO_NULL_TEXT)
            .option("inferSchema", False))


def line_order() -> Column:
    """Order key of a row within its file: split offset, then row position in the split."""
    row_in_split = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.col("_metadata.file_block_start") * F.lit(ROWS_PER_SPLIT_BOUND) + row_in_split


def with_file_columns(df: DataFrame) -> DataFrame:
    """Add source_file, line_no and file_time from the scan's file metadata."""
    return df.withColumns({
        "source_file": F.col("_metadata.file_path"),
        "line_no": line_order(),
        "file_time": F.col("_metadata.file_modification_time"),
    })


def batch_from_name(path: Column, suffix: str, start: str = "") -> Column:
    """Batch id from a file name ``<batch><suffix>`` (e.g. ``Proj_1_A.muts.maf``), from the first ``start`` on."""
    name = F.substring_index(path, "/", -1)
    return F.nullif(F.regexp_extract(name, f"^.*?({re.escape(start)}.*){re.escape(suffix)}$", 1), F.lit(""))


def batch_from_folder(path: Column, levels_up: int = 1) -> Column:
    """Batch id from a folder name of the path (1 = the file's own folder)."""
    return F.element_at(F.split(path, "/"), -1 - levels_up)


def _typed(df: DataFrame, table: str, keep_extra: bool = True, required: tuple[str, ...] = ()) -> DataFrame:
    """Cast the declared columns of ``table`` present in ``df``; booleans are read case-insensitively.

    The text ``NA`` is a missing value in every column. A column of
    ``required`` that the files lack is an error.
    """
    schema = _parse_datatype_string(SCHEMAS[table])
    names = {c.replace(".", "_"): c for c in df.columns}
    if lacking := [name for name in required if name not in names]:
        raise ValueError(f"columns missing in the files for {table}: {', '.join(lacking)}")
    cols = []
    for field in schema.fields:
        source = names.get(field.name)
        if source is None:
            continue
        c = F.col(f"`{source}`")
        if isinstance(field.dataType, BooleanType):
            c = F.when(F.upper(c) == "TRUE", True).when(F.upper(c) == "FALSE", False)
        elif not isinstance(field.dataType, StringType):
            c = c.try_cast(field.dataType)
        elif field.name not in ("source_file", "batch_id", "sample_role"):
            c = F.nullif(c, F.lit("NA"))
        cols.append(c.alias(field.name))
    declared = {f.name for f in schema.fields}
    extra = [F.col(f"`{c}`").alias(c.replace(".", "_")) for c in df.columns
             if keep_extra and c.replace(".", "_") not in declared]
    return df.select(*cols, *extra)


KNOWN_HEADERS = 10_000
FILE_COLUMNS = ("source_file", "line_no", "file_time")


def _headed_lines(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Lines of tab-separated files, and one row per file with its header: ``header_no`` and ``names``.

    The header is a file's first line that doesn't begin with ``#``; from there
    on, such a line is a row like any other. A name that an earlier one differs
    from only in case gets its position added. Every use of the headers would
    read all files again, so those of up to ``KNOWN_HEADERS`` files are fetched.
    """
    lines = with_file_columns(spark.read.text(paths)).withColumnsRenamed({c: f"_{c}" for c in FILE_COLUMNS})
    first = lines.where(~F.col("value").startswith("#")).groupBy("_source_file").agg(
        F.min(F.struct("_line_no", "value")).alias("first"))
    names = F.split("first.value", "\t", -1)

    def once(name: Column, i: Column) -> Column:
        earlier = F.transform(F.slice(names, F.lit(1), i), F.lower)
        return F.when(F.array_contains(earlier, F.lower(name)), F.concat_ws("_", name, i)).otherwise(name)

    heads = first.select("_source_file", F.col("first._line_no").alias("header_no"), F.transform(names, once).alias("names"))
    found = heads.limit(KNOWN_HEADERS + 1).collect()
    return lines, spark.createDataFrame(found, heads.schema) if len(found) <= KNOWN_HEADERS else heads


def _refuse(heads: DataFrame, wrong: Column, what: str) -> None:
    """Raise an error that names some of the files whose header is ``wrong``."""
    if files := [r[0] for r in heads.where(wrong).select("_source_file").orderBy("_source_file").limit(5).collect()]:
        raise ValueError(f"{what}: {', '.join(files)}")


def read_tab_lines(spark: SparkSession, paths: str | list[str], required: tuple[str, ...] = (),
                   places: dict[int, str] | None = None) -> DataFrame:
    """Tab-separated files split as text, each by its own header line.

    The CSV reader turns every empty field into NULL and reads all files by
    the first one's header; splitting the lines keeps an empty field as ''
    and every value under its name. A column that only some files have is
    NULL in the others; a file that lacks a ``required`` one is refused.
    ``places`` names columns by their place, counted from 1, whatever their
    headers say. Files that carry ``source_file``, ``line_no`` or ``file_time``
    columns, as exported tables do, keep them; otherwise they say where a row
    was read.
    """
    lines, heads = _headed_lines(spark, paths)
    places = places or {}
    if places:
        _refuse(heads, F.size("names") < max(places), f"fewer than {max(places)} columns")
        named = F.transform("names", lambda name, i: F.coalesce(
            F.try_element_at(F.create_map(*[F.lit(v) for place in places.items() for v in place]), i + 1), name))
        heads = heads.withColumn("names", named)
    for name in required:
        _refuse(heads, ~F.array_contains(F.transform("names", F.lower), name.lower()), f"column {name} missing")
    found = heads.select(F.posexplode("names")).groupBy(F.lower("col").alias("key")).agg(F.min(F.struct("pos", "col")).alias("at"))
    names = {r["key"]: r["at"]["col"] for r in found.orderBy("at.pos", "key").collect()}
    place = {key: F.nullif(F.array_position(F.transform("names", F.lower), key), F.lit(0)) - 1 for key in names}
    heads = heads.select("_source_file", "header_no", F.struct(
        *[place[key].cast("int").alias(f"c{i}") for i, key in enumerate(names)]).alias("_at"))
    parts = F.split(F.col("value"), "\t", -1)
    values = {key: F.get(parts, F.col(f"_at.c{i}")) for i, key in enumerate(names)}
    own = [F.when(F.col(f"_at.c{list(names).index(c)}").isNotNull(), values[c].try_cast(lines.schema[f"_{c}"].dataType))
           .otherwise(F.col(f"_{c}")).alias(c) if c in names else F.col(f"_{c}").alias(c) for c in FILE_COLUMNS]
    folders = [c for c in lines.columns if c not in ("value", *(f"_{c}" for c in FILE_COLUMNS))]
    return lines.join(sized_broadcast(heads), "_source_file").where("_line_no > header_no").select(
        *[values[key].alias(name) for key, name in names.items() if key not in (*FILE_COLUMNS, *folders)], *folders, *own,
        F.col("_source_file").alias("read_from"))


# What the mutation filter reads of a call; a file without one of these columns can't be filtered.
CALL_COLUMNS = (
    "Tumor_Sample_Barcode", "Matched_Norm_Sample_Barcode", "Chromosome", "Start_Position", "End_Position", "Variant_Type",
    "Reference_Allele", "Tumor_Seq_Allele2", "t_depth", "t_alt_count", "TYPE", "set", "hotspot_whitelist", "FILTER",
)


def read_call_files(spark: SparkSession, paths: str | list[str], suffix: str = ".muts.maf", start: str = "Proj",
                    required: tuple[str, ...] = CALL_COLUMNS) -> DataFrame:
    """Call files (MAF) of every batch.

    The batch id is the file name from its first ``start`` up to ``suffix``,
    NULL for other names. A file that lacks a ``required`` column is refused.
    """
    raw = read_tab_lines(spark, paths, required)
    raw = raw.withColumn("batch_id", batch_from_name(F.col("source_file"), suffix, start)).drop("read_from")
    return _typed(raw, "mutation_calls")


def read_caller_records(spark: SparkSession, paths: str | list[str], batch_levels_up: int = 1) -> DataFrame:
    """Caller-record files (``<tumor>.vardict.vcf`` / ``<tumor>.mutect.vcf``) in per-batch folders."""
    schema = ", ".join(f"{c} {'bigint' if c == 'POS' else 'string'}" for c in VCF_COLUMNS)
    raw = with_file_columns(_tsv(spark, False).schema(schema).csv(paths))
    return raw.withColumn("batch_id", batch_from_folder(F.col("source_file"), batch_levels_up))


# Count columns of delivered fillout files, by the names that the table gives them.
FILLOUT_NAMES = {
    "t_ref_count": "refcount", "t_alt_count": "altcount", "t_total_count": "totcount", "t_variant_frequency": "VF",
    "t_total_count_forward": "totcountFor", "t_ref_count_forward": "refcountFor", "t_alt_count_forward": "altcountFor",
}
FILLOUT_COLUMNS = ("Tumor_Sample_Barcode", "Chromosome", "Start_Position", "Reference_Allele", "Tumor_Seq_Allele1")

# The counting tool's own files: the places of their counts, from 1, and the headers that show nothing has moved.
COUNT_PLACES = {33: "refcount", 34: "altcount", 38: "totcount", 39: "VF", 40: "totcountFor", 41: "refcountFor", 42: "altcountFor"}
COUNT_HEADERS = {34: "t_alt_count", 42: "t_alt_count_forward"}
COUNT_FILES = r"\.(tumor|normal)\.per_sample_output_fo\.maf$"


def read_fillouts(spark: SparkSession, paths: str | list[str], role: str, batch_levels_up: int = 2) -> DataFrame:
    """Fillout files of one sample role (``.../<batch>/<role>/<sample>.fillout``) whose counts have known names."""
    raw = read_tab_lines(spark, paths)
    raw = raw.withColumns({"sample_role": F.lit(role),
                           "batch_id": batch_from_folder(F.col("source_file"), batch_levels_up)})
    raw = raw.withColumnsRenamed({old: new for old, new in FILLOUT_NAMES.items() if new not in raw.columns})
    return _typed(raw, "allele_fillouts", keep_extra=False, required=(*FILLOUT_COLUMNS, "altcount", "altcountFor"))


def read_count_files(spark: SparkSession, paths: str | list[str], batch_levels_up: int = 2) -> DataFrame:
    """Fillouts as the counting tool delivers them (``.../<batch>/fillout/<tumor>.<role>.per_sample_output_fo.maf``).

    Counts are known by their places, everything else by name. The role comes
    from the file's name, the batch from its folder unless the file has a
    ``batch_id`` column. Files that lack a count column are refused, also those
    where the headers of two counts show that columns have moved.
    """
    _, heads = _headed_lines(spark, paths)
    _refuse(heads, ~F.col("_source_file").rlike(COUNT_FILES), "neither tumor nor normal in the name")
    for place, header in COUNT_HEADERS.items():
        _refuse(heads, F.coalesce(F.get("names", F.lit(place - 1)) != header, F.lit(True)), f"column {place} isn't {header}")
    raw = read_tab_lines(spark, paths, FILLOUT_COLUMNS, COUNT_PLACES)
    batch = batch_from_folder(F.col("read_from"), batch_levels_up)
    return _typed(raw.withColumns({
        "sample_role": F.regexp_extract("read_from", COUNT_FILES, 1),
        "batch_id": F.coalesce("batch_id", batch) if "batch_id" in raw.columns else batch}),
        "allele_fillouts", keep_extra=False)


def read_pairing_files(spark: SparkSession, paths: str | list[str],
                       suffix: str = "_sample_pairing.txt") -> DataFrame:
    """Headerless pairing files: normal, tumor per line."""
    raw = with_file_columns(_tsv(spark, False).schema("N string, T string").csv(paths))
    return raw.withColumn("batch_id", batch_from_name(F.col("source_file"), suffix)).drop("file_time")


def read_fit_reports(spark: SparkSession, paths: str | list[str], batch_levels_up: int = 3) -> DataFrame:
    """Fit report lines (``.../<batch>/<T>__<N>/<run>/<T>__<N>.out``)."""
    raw = spark.read.text(paths).withColumnRenamed("value", "line")
    raw = raw.withColumns({"source_file": F.col("_metadata.file_path"), "line_no": line_order()})
    return raw.withColumn("batch_id", batch_from_folder(F.col("source_file"), batch_levels_up))


def read_gene_calls(spark: SparkSession, paths: str | list[str], batch: Column | None = None) -> DataFrame:
    """Gene-level copy-number tables (dotted column names become underscores)."""
    raw = read_tab_lines(spark, paths)
    if "batch_id" not in raw.columns:
        raw = raw.withColumn("batch_id", batch if batch is not None else
                             batch_from_name(F.col("source_file"), "_genelevel_cna.txt"))
    return _typed(raw.drop(*FILE_COLUMNS, "read_from"), "gene_cna")


def read_segments(spark: SparkSession, paths: str | list[str], batch_levels_up: int = 3) -> DataFrame:
    """Segment files of fit runs (``.../<batch>/<T>__<N>/<run>/...cncf.txt``)."""
    raw = read_tab_lines(spark, paths)
    raw = raw.withColumns({"sample": F.element_at(F.split(F.col("source_file"), "/"), -3),
                           "batch_id": batch_from_folder(F.col("source_file"), batch_levels_up)})
    renames = {"chrom": "chr", "loc.start": "seg_start", "loc.end": "seg_end", "seg.start": "seg_start",
               "seg.end": "seg_end", "num.mark": "num_mark"}
    for old, new in renames.items():
        if old in raw.columns:
            raw = raw.withColumnRenamed(old, new)
    return _typed(raw, "cn_segments", keep_extra=False)


def read_call_lookup(spark: SparkSession, path: str) -> DataFrame:
    """State-to-call lookup table; ``row_no`` keeps the file order (first row wins)."""
    raw = _tsv(spark, True).csv(path).withColumn("row_no", line_order())
    return _typed(raw, "cn_call_lookup", keep_extra=False)


def read_gene_targets(spark: SparkSession, path: str) -> DataFrame:
    """Target gene intervals: Hugo_Symbol, chr, gene_start, gene_end."""
    return _typed(_tsv(spark, True).csv(path), "gene_targets", keep_extra=False)


def read_gene_annotation(spark: SparkSession, path: str) -> DataFrame:
    """Gene list snapshot: a JSON array of objects with ``hugoSymbol`` and ``tsg``."""
    raw = spark.read.option("multiLine", True).schema("hugoSymbol string, tsg string").json(path)
    return _typed(raw, "gene_annotation", keep_extra=False)
