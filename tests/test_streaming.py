"""Streaming jobs: several micro-batches, a stop and a restart on one checkpoint."""

from datetime import datetime

from lakecurate import schemas
from lakecurate.plans.retail import clean_retail
from lakecurate.streaming.landing import LandingStreamPaths, read_transactions
from lakecurate.streaming.monitors import run_status_monitor


def write_parts(spark, rows, schema, folder):
    """Write each group of rows as its own file, in order."""
    for i, part in enumerate(rows):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/part{i}")


def test_status_windows_count_late_responses(spark, scratch_dir):
    src = f"{scratch_dir}/responses"
    rows = [
        [(1, "u", datetime(2024, 1, 1, 10, 5), 200, None, "[]"), (2, "u", datetime(2024, 1, 1, 11, 0), 500, None, "{}")],
        [(3, "u", datetime(2024, 1, 1, 10, 59), 429, None, "{}"), (4, "u", datetime(2024, 1, 1, 12, 0), 200, None, "[]")],
    ]
    for i, part in enumerate(rows):
        spark.createDataFrame(part, schemas.API_RESPONSE).coalesce(1).write.parquet(f"{src}/p{i}")

    def stream():
        return spark.readStream.schema(schemas.API_RESPONSE).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")

    run_status_monitor(spark, stream(), f"{scratch_dir}/sink", f"{scratch_dir}/ckpt")
    out = run_status_monitor(spark, stream(), f"{scratch_dir}/sink", f"{scratch_dir}/ckpt")
    got = {(r["window_start"].hour, r["status"]): (r["responses"], r["error_share"]) for r in out.collect()}
    assert got == {(10, 200): (1, 0.5), (10, 429): (1, 0.5), (11, 500): (1, 1.0), (12, 200): (1, 0.0)}


def test_landing_replay_after_a_stop_keeps_all_rows(spark, sf0001, scratch_dir):
    from lakecurate.plans.api import read_api_responses
    from lakecurate.streaming.landing import LandingStreamPaths, _batch_writer, read_transactions

    responses, paths = read_api_responses(spark, sf0001), LandingStreamPaths(scratch_dir)
    write = _batch_writer(paths, snapshot_batches=2)
    parts = [responses.where(f"request_id % 4 = {i}") for i in range(4)]
    for i in range(3):
        write(parts[i], i)
    before = sorted(map(repr, read_transactions(spark, paths).collect()))
    # A stop in the fourth batch leaves unfinished folders of its own.
    for folder in (paths.table, paths.snapshots):
        spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/batch=3")
    assert sorted(map(repr, read_transactions(spark, paths).collect())) == before
    write(parts[3], 3)
    whole = LandingStreamPaths(f"{scratch_dir}/whole")
    _batch_writer(whole, snapshot_batches=2)(responses, 0)
    assert sorted(map(repr, read_transactions(spark, paths).collect())) == sorted(map(repr, read_transactions(spark, whole).collect()))


def test_covered_snapshots_and_batches_go(spark, sf0001, scratch_dir):
    from lakecurate.plans.api import read_api_responses
    from lakecurate.streaming.landing import LandingStreamPaths, _batch_writer, _complete, read_transactions

    responses, paths = read_api_responses(spark, sf0001), LandingStreamPaths(scratch_dir)
    parts = [responses.where(f"request_id % 8 = {i}") for i in range(8)]
    earlier = _batch_writer(paths, snapshot_batches=2)
    earlier(parts[0], 0)
    write = _batch_writer(paths, snapshot_batches=2)
    for i in range(1, 8):
        write(parts[i], i)
    # Batch 0 is from an earlier run, which alone may remove it.
    assert sorted(_complete(spark, paths.table)) == [0, 6, 7]
    assert sorted(_complete(spark, paths.snapshots)) == [5, 7]
    assert len(_complete(spark, paths.landing)) == 8
    once = LandingStreamPaths(f"{scratch_dir}/once")
    _batch_writer(once, snapshot_batches=2)(responses, 0)
    want = sorted(map(repr, read_transactions(spark, once).collect()))
    assert sorted(map(repr, read_transactions(spark, paths).collect())) == want
    # A batch that is run again after a stop finds all that it needs.
    _batch_writer(paths, snapshot_batches=2)(parts[7], 7)
    assert sorted(map(repr, read_transactions(spark, paths).collect())) == want
