"""Stopping jobs that change a published table between any two of their steps."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakecurate import schemas
from lakecurate.plans.api import create_profile_table, merge_profiles_into_table, refresh_customer_360, upsert_profiles
from lakecurate.plans.customers import customer_360
from lakecurate.sinks.files import publish_declared, publish_partitioned
from lakecurate.sinks.partitions import finish_replacement, replace_partitions, unreferenced_folders
from tests.test_customers import doc, sess, txn

T1, T2 = (datetime(2024, m, 1, tzinfo=timezone.utc) for m in (1, 2))


class Stopped(Exception):
    pass


@pytest.fixture
def stop_before(monkeypatch):
    """Makes the n-th catalog change from now on fail, as if the job were killed there."""
    real, left = SparkSession.sql, []

    def sql(self, text, *args, **more):
        if left and text.startswith("ALTER"):
            if not left[0]:
                raise Stopped
            left[0] -= 1
        return real(self, text, *args, **more)

    monkeypatch.setattr(SparkSession, "sql", sql)

    def after(steps):
        left[:] = [] if steps is None else [steps]

    return after


def until_complete(stop_before, job, check, steps=range(100)):
    """Runs ``job`` with a stop before each of its steps in turn and then again; returns the step that doesn't exist."""
    for step in steps:
        stop_before(step)
        try:
            job(step)
        except Stopped:
            stop_before(None)
            check(False, step)
            job(step)
            check(True, step)
        else:
            stop_before(None)
            check(True, step)
            return step
    raise AssertionError("the job never completed")


def rows(spark, table):
    return sorted(map(repr, spark.table(table).collect()))


def test_refresh_survives_a_stop_at_any_step(spark, scratch_dir, stop_before):
    people = [doc(f"C{i}", [txn(f"T{i}", float(i))], region=r) for i, r in enumerate(["EMEA", "NA", None, "EMEA", "LATAM"])]
    customers = spark.createDataFrame(people, schemas.CUSTOMER_DOCUMENT)
    engagement = spark.createDataFrame([("C0", [sess("s", 120, ["a"])], ("gold", 5, None))], schemas.ENGAGEMENT_RECORD)
    # C0 moves to another region, C2 and C4 leave theirs empty, C3 is sent again unchanged, C9 is new.
    moved = [doc("C0", [txn("T0", 1.0)], region="NA"), doc("C2", [txn("T2", 2.0)], region="EMEA"), people[3],
             doc("C4", [], region="it's new"), doc("C9", [], region=None)]
    update = spark.createDataFrame(moved, schemas.CUSTOMER_DOCUMENT).selectExpr(
        "timestamp'2024-01-15' AS fetched_at", "1L AS request_id", "0 AS doc_index", "*")
    profiles = upsert_profiles(customers, update).cache()

    def start(name):
        customer_360(spark, customers, engagement, name, f"{scratch_dir}/{name}", T1, database_location=f"{scratch_dir}/db", buckets=2)

    start("stops.whole")
    refresh_customer_360(spark, "stops.whole", profiles, engagement, f"{scratch_dir}/whole", T2)
    want = rows(spark, "stops.whole")
    assert sum("2024, 2, 1" in r for r in want) == 5 and len(want) == 6
    untouched = [r for r in want if "2024, 1, 1" in r]
    started = set()

    def job(step):
        name = f"stops.t{step}"
        if step not in started:
            stop_before(None)
            start(name)
            started.add(step)
            stop_before(step)
        refresh_customer_360(spark, name, profiles, engagement, f"{scratch_dir}/{step}-{len(started)}-{name}", T2)

    def check(done, step):
        now = rows(spark, f"stops.t{step}")
        assert now == want if done else set(untouched) <= set(now)

    # Before the decision, after it, between two partitions, after the last one, and no stop.
    assert until_complete(stop_before, job, check, [0, 1, 4, 8, 99]) == 99


def test_merge_writes_few_buckets_and_survives_a_stop(spark, scratch_dir, stop_before):
    base = spark.createDataFrame([doc(f"C{i}", []) for i in range(60)], schemas.CUSTOMER_DOCUMENT)

    def updates(*names):
        return spark.createDataFrame([doc(n, [txn("T", 7.0)]) for n in names], schemas.CUSTOMER_DOCUMENT).selectExpr(
            "timestamp'2024-01-15' AS fetched_at", "1L AS request_id", "0 AS doc_index", "*")

    def files(table):
        return {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}

    create_profile_table(spark, "merges.t", base, f"{scratch_dir}/t", buckets=16)
    before, old = files("merges.t"), rows(spark, "merges.t")

    def check(done, step):
        now = rows(spark, "merges.t")
        assert len(now) in (60, 61) and len(set(old) - set(now)) <= 1
        if done:
            assert sum("source='api'" in r for r in now) == 2 and len(now) == 61

    until_complete(stop_before, lambda step: merge_profiles_into_table(spark, "merges.t", updates("C7", "N1"), f"{scratch_dir}/m{step}"), check)
    assert len(before - files("merges.t")) <= 2
    kept = files("merges.t")
    assert merge_profiles_into_table(spark, "merges.t", updates("C7", "N1"), f"{scratch_dir}/again").count() == 0
    assert files("merges.t") == kept


def test_declared_table_keeps_its_rows_until_new_ones_are_complete(spark, scratch_dir, stop_before):
    columns = [("id", "int"), ("place", "string")]
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id int, place string")
    new = spark.createDataFrame([("7", "b"), ("8", "")], "id string, place string")

    def publish(df):
        publish_declared(df, "declared_stop.t", columns, "place")

    publish(old)
    kept = rows(spark, "declared_stop.t")
    failing = new.withColumn("id", F.when(F.col("id") == "8", F.raise_error(F.lit("made up"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up"):
        publish(failing)
    assert rows(spark, "declared_stop.t") == kept

    def check(done, step):
        assert not done or rows(spark, "declared_stop.t") == ["Row(id=7, place='b')", "Row(id=8, place=None)"]

    until_complete(stop_before, lambda step: publish(new), check)


def test_unfinished_replacements_are_not_overtaken_and_old_folders_are_listed(spark, scratch_dir, stop_before):
    df = spark.createDataFrame([(1, "a/b c%+"), (2, "é"), (3, None)], "id int, place string")
    publish_partitioned(df, "folders.t", "place", location=f"{scratch_dir}/t")
    new = df.where("id = 1").withColumn("id", F.lit(9))
    stop_before(1)
    with pytest.raises(Stopped):
        replace_partitions(new, "folders.t", new.select("place"))
    stop_before(None)
    with pytest.raises(RuntimeError):
        replace_partitions(new, "folders.t", new.select("place"))
    assert finish_replacement(spark, "folders.t") and not finish_replacement(spark, "folders.t")
    assert sorted(r.id for r in spark.table("folders.t").collect()) == [2, 3, 9]
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").load(f"{scratch_dir}/t*")
    unused = [r.folder for r in unreferenced_folders(spark, "folders.t", listing.drop("content")).collect()]
    # The former folder of the replaced partition, and the list of the replacement itself.
    assert len(unused) == 2 and {u.rsplit("/", 1)[-1][:8] for u in unused} == {"place=a%", "plan"}


def test_kept_rows_stay_beside_new_ones(spark, scratch_dir):
    rows = [(1, "a"), (1, "a"), (2, None), (3, "b")]
    publish_partitioned(spark.createDataFrame(rows, "id long, place string"), "folders.kept", "place", location=f"{scratch_dir}/t")
    stored = spark.table("folders.kept")
    new = spark.createDataFrame([(4, "a"), (5, "")], "id long, place string")
    replace_partitions(new, "folders.kept", new.select("place"), kept=stored.where("place = 'a' or place is null"))
    got = [tuple(r) for r in spark.table("folders.kept").collect()]
    assert sorted(got, key=repr) == sorted([*rows, (4, "a"), (5, None)], key=repr)
