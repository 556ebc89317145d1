"""Tagged calls brought up to date after new deliveries (made-up rows)."""

import pytest
from builders import T0, T1, call, cohort, table, write_folder

from oncosieve.plans import releases
from oncosieve.sources.sinks import written_values


def other(row):
    return dict(row, batch_id="B2", source_file=row["source_file"].replace("B1", "B2"))


def test_only_batches_with_new_deliveries_are_tagged_again(spark, workdir, monkeypatch):
    calls, records, fillouts = cohort()
    first = [call(1, 100, file_time=T0), call(2, 300, file_time=T0), other(call(1, 100, file_time=T0))]
    # Delivered again: a call moved to another line, one with another FILTER, one more, and one that is gone.
    later = [call(7, 100, file_time=T1, FILTER="low_vaf"), call(8, 700, file_time=T1), call(9, 700, file_time=T1)]
    folder, out = write_folder(spark, f"{workdir}/in", {"vcf_records": records, "allele_fillouts": fillouts}), f"{workdir}/out"

    def update(rows):
        found = releases.update_release(spark, folder, out, table(spark, "mutation_calls", rows))
        return sorted((r["batch_id"], r["var_tag"].split(":")[2], r["FILTER"], r["change"]) for r in found.collect())

    start = update(first)
    assert [row[3] for row in start] == ["added"] * 3 and {row[0] for row in start} == {"B1", "B2"}
    untouched = set(spark.read.parquet(f"{out}/tagged_calls/batch_id=B2").inputFiles())
    assert update(first) == []

    retag = releases.retag_batches

    def stop(*args):
        retag(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(releases, "retag_batches", stop)
        with pytest.raises(KeyboardInterrupt):
            update(first + later)
    before = {row[1]: row[2] for row in start if row[0] == "B1"}
    found = update(first + later)
    assert sorted((b, pos, change) for b, pos, _, change in found) == [
        ("B1", "100", "added"), ("B1", "100", "withdrawn"), ("B1", "300", "withdrawn"), ("B1", "700", "added")]
    assert {pos: name for _, pos, name, change in found if change == "withdrawn"} == before
    assert set(spark.read.parquet(f"{out}/tagged_calls/batch_id=B2").inputFiles()) == untouched
    assert written_values(spark, f"{out}/tagged_calls") == ["B1", "B2"] and update(first + later) == []
