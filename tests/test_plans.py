"""Shape of the physical plans: no Python in the hot path, semi-joins for
record subsets, batch filters pushed into the scans, the largest inputs
shuffled once and low-cardinality keys kept out of shuffles."""

from contextlib import contextmanager

from oncosieve.operators import calls as calls_ops
from oncosieve.plans import copy_number, mutation
from oncosieve.sources.sinks import pending_only
from oncosieve.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_filter(spark, small):
    for df in (mutation.tag_calls(spark, small), copy_number.cna_filtered_genes(spark, small),
               copy_number.gene_level_calls(spark, small)):
        text = plan_of(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_record_subsets_are_semi_joins(spark, small):
    text = plan_of(mutation.caller_record_subsets(spark, small))
    assert "LeftSemi" in text


def test_finished_batches_are_filtered_in_the_scan(spark, small):
    calls = pending_only(read_table(spark, small, "mutation_calls"), ["Proj_X"])
    text = calls_ops.current_calls(calls)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "Proj_X" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_of(mutation.mapping_quality_flag(spark, small))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "NORMAL" not in read_schema and "QUAL" not in read_schema


def test_record_texts_are_split_once_for_all_values(spark, small):
    text = plan_of(mutation.strand_flag(spark, small))
    assert text.count("split(FORMAT") == text.count("split(SAMPLE") == 1


@contextmanager
def broadcast_off(spark):
    """Only explicit, size-checked broadcasts stay, as on tables too large for automatic ones."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_first_caller_records_shuffled_once(spark, small):
    with broadcast_off(spark):
        df = mutation.calls_with_caller_records(spark, small)
        df.collect()
        text = plan_of(df)
    reused = [line for line in text.splitlines() if "ReusedExchange" in line and "_rec_pos" in line]
    assert "isFinalPlan=true" in text and reused


def test_gene_level_join_does_not_shuffle_on_bins(spark, small):
    with broadcast_off(spark):
        text = plan_of(copy_number.gene_level_calls(spark, small))
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text
