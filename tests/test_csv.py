"""Reading CSV files in blocks that cut through quoted values."""

import random

import pytest

from lakecurate.plans.retail_csv_job import main
from lakecurate.sinks.files import csv_export
from lakecurate.sources.csv import csv_records, csv_scan_split
from lakecurate.sources.files import csv_scan


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("seed", [1, 2])
def test_blocks_give_the_rows_of_the_plain_reader(spark, scratch_dir, small_blocks, seed):
    rng = random.Random(seed)
    bits = ["a", '"', ",", "\n", " ", "é", "x\ny", "\r\n", '""', "z" * 30, "\n" * 900 if seed == 2 else "b"]
    text = lambda: rng.choice([None, "", "".join(rng.choices(bits, k=rng.randint(1, 8)))])
    df = spark.createDataFrame([(i, text(), rng.choice([None, 1.5]), text()) for i in range(300)], "id int, t string, v double, u string")
    csv_export(df.repartition(3), f"{scratch_dir}/out")
    want = sorted(map(repr, csv_scan(spark, f"{scratch_dir}/out", df.schema).collect()))
    assert sorted(map(repr, csv_scan_split(spark, f"{scratch_dir}/out", df.schema).collect())) == want
    # One file is shared out among several tasks.
    assert spark.read.text(f"{scratch_dir}/out").rdd.getNumPartitions() > 6


def test_headers_and_unfinished_files(spark, scratch_dir, small_blocks):
    with open(f"{scratch_dir}/a.csv", "w", newline="") as f:
        f.write('\r\n"first\r\n' + "long " * 300 + 'name",b\r\n1,"x, y"\r\n\r\n2,z')
    assert sorted(map(tuple, csv_scan_split(spark, f"{scratch_dir}/a.csv", "a int, b string").collect())) == [(1, "x, y"), (2, "z")]
    with open(f"{scratch_dir}/b.csv", "w") as f:
        f.write('a,b\n1,"never closed\n2,z\n')
    with pytest.raises(ValueError, match="b.csv"):
        csv_records(spark, f"{scratch_dir}/b.csv")


def test_retail_job_from_the_command_line(spark, scratch_dir):
    header = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
    line = '900,A1,"blue\nmug",3,2024-01-02 03:04:05,2.5,1004.0,Land\n'
    with open(f"{scratch_dir}/lines.csv", "w") as f:
        f.write(header + line + line + "901,A1,mug,0,2024-01-02 03:04:05,2.5,,Land\n")
    run = main(["--input", f"{scratch_dir}/lines.csv", "--staging", f"{scratch_dir}/s", "--database", "csv_job", "--table", "t",
                "--database-location", f"{scratch_dir}/db"], spark)
    assert run.counts == {"raw": 3, "distinct": 2, "clean": 1, "published": 1}
    assert [(r.product_name, r.customer_id, r.total_amount) for r in spark.table("csv_job.t").collect()] == [("blue\nmug", "1004", 7.5)]
    assert [(r.invoice, r.reason) for r in spark.read.parquet(run.quarantine).collect()] == [("901", "zero_quantity")]
