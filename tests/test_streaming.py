"""Streaming jobs: arrival in several files, replacement of a delivery, and
restart from saved progress without double counting (made-up rows)."""

import re

import pytest
from builders import T0, T1, call, cohort, table, write_folder
from oncosieve.plans import mutation
from oncosieve.sources.sinks import finished_batches
from oncosieve.streaming import allele_counts
from oncosieve.streaming.allele_counts import stream_allele_counts, update_allele_counts
from oncosieve.streaming.call_counts import update_call_counts
from oncosieve.streaming.common import file_stream
from oncosieve.streaming.mutation_stream import landed_calls, mutation_filter_stream, update_mutation_filter


def land(spark, folder, name, table_name, rows):
    table(spark, table_name, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def counts(df):
    return {r["batch_id"]: (r["rows"], r["tumors"], r["last_delivery"]) for r in df.collect()}


def test_call_counts_replace_deliveries_and_resume(spark, workdir):
    source, state = f"{workdir}/arrivals", f"{workdir}/state"
    first = [call(i, 100 + i, file_time=T0) for i in range(1, 5)]
    land(spark, source, "d1", "mutation_calls", first)

    def stream():
        return file_stream(spark, f"{source}/*", "mutation_calls")

    assert counts(update_call_counts(spark, stream(), state)) == {"B1": (4, 1, T0)}
    assert counts(update_call_counts(spark, stream(), state)) == {"B1": (4, 1, T0)}
    again = [call(i, 100 + i, file_time=T1) for i in range(1, 3)]
    again.append(call(3, 300, file_time=T1, Tumor_Sample_Barcode="s_C_AAAAAA_T002_d"))
    land(spark, source, "d2", "mutation_calls", again)
    assert counts(update_call_counts(spark, stream(), state)) == {"B1": (3, 2, T1)}


def test_allele_counts_resume_without_double_counting(spark, workdir):
    source, state = f"{workdir}/reads", f"{workdir}/state"
    read = dict(sample="S1", chr="1", pos=10, ref="A", alt="C", ref_seen=False, alt_seen=True, is_forward=True,
                mapq=60, batch_id="B1")
    land(spark, source, "r1", "read_observations", [read, read, dict(read, alt_seen=False, ref_seen=True)])

    def stream():
        return file_stream(spark, f"{source}/*", "read_observations")

    got = update_allele_counts(spark, stream(), state).first()
    assert (got["totcount"], got["refcount"], got["altcount"], got["altcountFor"]) == (3, 1, 2, 2)
    got = update_allele_counts(spark, stream(), state).first()
    assert got["totcount"] == 3
    land(spark, source, "r2", "read_observations", [dict(read, is_forward=False)])
    got = update_allele_counts(spark, stream(), state).first()
    assert (got["totcount"], got["altcount"], got["altcountFor"]) == (4, 3, 2)


def test_compacted_counts_survive_a_stop(spark, workdir, monkeypatch):
    """Compaction stops before it is recorded; then counts go on as before, and later ones replace what they add up."""
    source, state = f"{workdir}/reads", f"{workdir}/state"
    read = dict(sample="S1", chr="1", pos=10, ref="A", alt="C", ref_seen=False, alt_seen=True, is_forward=True,
                mapq=60, batch_id="B1")

    def update(turn):
        land(spark, source, f"r{turn}", "read_observations", [read] * turn)
        return update_allele_counts(spark, file_stream(spark, f"{source}/*", "read_observations"), state, compact_after=1)

    def stop(*_):
        raise KeyboardInterrupt

    assert update(1).first()["totcount"] == 1
    with monkeypatch.context() as patch:
        patch.setattr(allele_counts, "mark_finished", stop)
        with pytest.raises(KeyboardInterrupt):
            update(2)
    assert finished_batches(spark, f"{state}/compacted") == []
    assert allele_counts.merge_counts(allele_counts.counted_so_far(spark, state)[0]).first()["totcount"] == 3
    total = 3
    for turn in range(3, 7):
        total += turn
        assert update(turn).first()["totcount"] == total
        partials, newer = allele_counts.counted_so_far(spark, state)
        assert len(newer) <= 1 and len(partials.inputFiles()) <= 2


def test_only_touched_batches_are_read_again(spark, workdir):
    arrivals, out = f"{workdir}/arrivals", f"{workdir}/out"
    folder = write_folder(spark, f"{workdir}/in", {})
    rows = [call(i, i, batch_id=b, source_file=f"/m/{b}") for i, b in enumerate(["007", "B2", None], 1)]
    land(spark, arrivals, "d1", "mutation_calls", rows)
    schema = table(spark, "mutation_calls", []).schema
    tagged = update_mutation_filter(spark, folder, file_stream(spark, f"{arrivals}/*", "mutation_calls"), out)
    assert sorted(r["batch_id"] for r in tagged.collect()) == ["007", "B2"]
    landed = landed_calls(spark, f"{out}/landed_calls", schema, ["007"])
    assert [r["batch_id"] for r in landed.collect()] == ["007"] and landed.schema.names == schema.names
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*batch_id", plan)
    assert landed.selectExpr("count(*)").first()[0] == 1


def tagged_rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_incremental_filter_equals_batch_run_after_each_arrival(spark, workdir):
    calls, records, fillouts = cohort()
    first = [c for c in calls if c["file_time"] == T0]
    later = [c for c in calls if c["file_time"] == T1]
    later += [dict(c, source_file="/store/mafs/B1_extra.muts.maf") for c in first]
    inputs = {"vcf_records": records, "allele_fillouts": fillouts}
    folder = write_folder(spark, f"{workdir}/in", inputs)
    arrivals, out = f"{workdir}/arrivals", f"{workdir}/out"

    def stream():
        return file_stream(spark, f"{arrivals}/*", "mutation_calls")

    def batch_run(rows):
        part = write_folder(spark, f"{workdir}/batch-{len(rows)}", dict(inputs, mutation_calls=rows))
        return mutation.tag_calls(spark, part)

    land(spark, arrivals, "d1", "mutation_calls", first)
    expected = batch_run(first)
    got = update_mutation_filter(spark, folder, stream(), out)
    assert tagged_rows(got, expected.columns) == tagged_rows(expected, expected.columns)

    land(spark, arrivals, "d2", "mutation_calls", later)
    expected = batch_run(first + later)
    got = update_mutation_filter(spark, folder, stream(), out)
    assert tagged_rows(got, expected.columns) == tagged_rows(expected, expected.columns)
    again = update_mutation_filter(spark, folder, stream(), out)
    assert tagged_rows(again, expected.columns) == tagged_rows(expected, expected.columns)


def test_stream_over_given_tables_equals_batch_run(spark, small):
    streamed = mutation_filter_stream(spark, small)
    direct = mutation.tag_calls(spark, small)
    columns = direct.columns
    assert streamed.count() == direct.count()
    assert streamed.select(*columns).exceptAll(direct).count() == 0
    assert direct.exceptAll(streamed.select(*columns)).count() == 0


def test_streamed_allele_counts_agree_with_batch_counts(spark, small):
    keys = ["batch_id", "sample", "chr", "pos", "ref", "alt"]
    counts = ["totcount", "refcount", "altcount", "altcountFor"]
    streamed = stream_allele_counts(spark, small).select(*keys, *counts)
    batch = mutation.allele_fillout_counts(spark, small).where("totcount > 0").select(*keys, *counts)
    assert batch.count() > 0
    assert batch.exceptAll(streamed.join(batch.select(*keys), keys, "left_semi")).count() == 0
    assert streamed.join(batch.select(*keys), keys, "left_semi").exceptAll(batch).count() == 0
