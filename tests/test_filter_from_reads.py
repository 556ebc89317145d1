"""The mutation filter from reads to tagged calls: stops at any table, and inputs without calls."""

import pytest
from builders import write_folder

from oncosieve.plans import jobs, mutation
from oncosieve.settings import Thresholds
from oncosieve.streaming import mutation_stream

TABLES = [jobs.SITE_LISTS, jobs.ALLELE_COUNTS, jobs.CALLER_RECORDS, jobs.FIRST_VERDICTS, jobs.SECOND_VERDICTS, jobs.TAGGED]


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def whole(spark, small):
    return sorted(map(str, jobs.tag_calls_from_reads(spark, small).collect()))


@pytest.mark.parametrize("stop_at", range(len(TABLES)))
def test_a_stopped_run_goes_on_with_the_table_it_was_writing(spark, small, workdir, whole, monkeypatch, stop_at):
    """The run ends after a table's files are in place, but before its batches are recorded as finished."""
    written, write = [], jobs.write_partitioned

    def stop(df, path, *keys):
        write(df, path, *keys)
        written.append(path.rsplit("/", 1)[1])
        if len(written) == stop_at + 1:
            raise Stopped

    monkeypatch.setattr(jobs, "write_partitioned", stop)
    with pytest.raises(Stopped):
        jobs.run_filter_from_reads(spark, small, workdir)
    batches = jobs.run_filter_from_reads(spark, small, workdir)
    assert batches and written == TABLES[:stop_at + 1] + TABLES[stop_at:]
    tagged = jobs.read_tagged(spark, small, workdir)
    columns = ["batch_id", "var_tag", "FILTER_in", "FILTER", "removefinal"]
    assert sorted(map(str, tagged.select(columns).distinct().collect())) == whole
    assert jobs.run_filter_from_reads(spark, small, workdir) == []


def test_written_table_holds_every_distinct_call(spark, small, workdir):
    jobs.run_filter_from_reads(spark, small, workdir)
    calls = mutation.tag_calls(spark, small)
    found = jobs.read_tagged(spark, small, workdir)
    assert set(calls.columns) | {"FILTER_in"} == set(found.columns)
    same = [c for c in calls.columns if c not in ("FILTER", "removefinal")]
    assert found.select(same).exceptAll(calls.select(same)).isEmpty() and found.count() == calls.count()


def test_longer_patient_prefix_counts_at_fewer_sites(spark, small, workdir):
    """In the named batches, tumors that differ in the eleventh or twelfth character are different patients."""
    batch = mutation.current_calls(spark, small).first()["batch_id"]
    t = Thresholds(long_prefix_batches=(batch,), long_patient_prefix=17)
    jobs.run_filter_from_reads(spark, small, workdir, t)
    patients = spark.read.parquet(f"{workdir}/{jobs.SITE_LISTS}").where(f"batch_id = '{batch}'").select("patient").distinct()
    assert {len(r[0]) for r in patients.collect()} == {17}


def test_no_calls_give_empty_tables(spark, small, workdir):
    folder = write_folder(spark, f"{workdir}/tables", {})
    for query in (jobs.mutation_post_filter, jobs.mutation_filter_restart, mutation_stream.mutation_filter_stream,
                  jobs.caller_record_subsets, jobs.tag_calls_from_reads):
        found = query(spark, folder)
        assert found.collect() == [] and found.schema.names == query(spark, small).schema.names, query.__name__
