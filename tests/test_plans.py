"""Physical plans keep the properties the jobs rely on at scale."""

from lakecurate.plans import customers, retail, retail_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filters_reach_the_scan(spark, sf001):
    p = plan_text(retail.run_clean_retail(spark, sf001))
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(price), Not(EqualTo(quantity,0)), GreaterThanOrEqual(price,0.0)]" in p


def test_lines_are_not_compared_where_they_are_read(spark, sf001):
    raw = retail.read_retail_lines(spark, sf001)
    for df in (retail.clean_retail(raw), retail.retail_quarantine(raw), retail.retail_quality_report(raw)):
        reading = plan_text(df).split("Exchange hashpartitioning(invoice")[1]
        assert "FileScan" in reading
        assert "HashAggregate" not in reading


def test_top_k_avoids_a_global_sort(spark, sf001):
    p = plan_text(retail.run_top_countries(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert "partial_count" in p


def test_rollup_prunes_unused_nested_fields(spark, sf001):
    p = plan_text(customers.run_engagement_rollup(spark, sf001))
    assert "ReadSchema" in p
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "app_version" not in read_schema and "last_updated" not in read_schema


def test_per_group_top_k_is_cut_before_the_group_shuffle(spark, sf001):
    p = plan_text(retail_reports.run_top_customers_by_country(spark, sf001))
    assert p.count("WindowGroupLimit") >= 2


def test_published_table_prunes_partitions(spark, scratch_dir):
    from lakecurate.sinks.files import publish_partitioned
    from lakecurate.sources.files import list_tables, table_scan

    df = spark.createDataFrame([("a", "NA"), ("b", "EMEA"), ("c", None)], "v string, region string")
    publish_partitioned(df, "prune_test.t", "region", location=f"{scratch_dir}/t")
    scan = table_scan(spark, "prune_test.t", "region = 'NA'")
    p = plan_text(scan)
    assert "PartitionFilters: [isnotnull(region" in p and "(region" in p
    assert [r["v"] for r in scan.collect()] == ["a"]
    assert "t" in {r["tableName"] for r in list_tables(spark, "prune_test").collect()}
