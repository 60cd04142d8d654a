"""File and catalog sinks.

Every sink overwrites its target, so a rerun after a failure leaves the same
result as one clean run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.sinks.partitions import finish_replacement, replace_partitions
from lakecurate.sources.files import quote


def parquet_stage(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder and return a DataFrame reading it back.

    Later steps read the staged files, which cuts the lineage: nothing
    upstream is recomputed, and values fixed once per run stay fixed.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def csv_export(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a CSV export with a header row.

    Quotes are escaped by doubling and blanks around values are preserved, so
    text with quotes, commas, line breaks or outer blanks survives a round trip
    read with ``multiLine``. By default each task writes its own part file; a
    single file is written only on request, by one task.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing, optionally at a shared location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{loc}")


def publish_partitioned(
    df: DataFrame,
    table: str,
    partition_col: str | Sequence[str],
    location: str | None = None,
    file_format: str = "parquet",
    rebalance: bool = True,
) -> DataFrame:
    """Replace ``table`` with ``df`` as Parquet partitioned on one or more columns.

    Rows are rebalanced on the partition column before the write, so each
    value gets few files while adaptive execution still splits a value that
    holds a large share of the rows over several tasks. Rows that already lie
    by that column need no ``rebalance``. NULL and empty
    partition values read back as NULL. ``file_format="hive"`` writes a Hive
    text table instead (it needs a Hive-enabled session, non-strict dynamic
    partitioning, and reads NULL partition values back as a placeholder
    string). Returns the table read back.

    Without a ``location``, every run writes to a fresh folder beside the
    database's tables and then points the table at it. Files that a stopped run
    left behind are never in the way, and readers keep the old rows until the
    new ones are complete.
    """
    spark = df.sparkSession
    columns = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    if not location:
        database, _, name = table.rpartition(".")
        root = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
        location = f"{root}/{name}-{uuid.uuid4().hex}"
    (
        (df.hint("rebalance", *columns) if rebalance else df)
        .write.format(file_format)
        .mode("overwrite")
        .partitionBy(*columns)
        .option("path", location)
        .saveAsTable(table)
    )
    return spark.table(table)


def declare_table(
    spark: SparkSession,
    table: str,
    columns: Sequence[tuple[str, str]],
    partition_col: str,
    location: str | None = None,
) -> None:
    """Declare a fixed-schema Parquet table partitioned on one column, if absent."""
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    cols = ", ".join(f"{quote(n)} {t}" for n, t in columns)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(table)} ({cols}) USING parquet "
        f"PARTITIONED BY ({quote(partition_col)}){loc}"
    )


def conform(df: DataFrame, table: str) -> DataFrame:
    """The columns of a declared table, matched by name and cast to its types."""
    target = df.sparkSession.table(quote(table)).schema
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for {table}: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def insert_by_name(
    df: DataFrame,
    table: str,
    partition_cols: Sequence[str] = (),
    overwrite: bool = True,
) -> DataFrame:
    """Insert into a declared table matching columns by name, casting to its types.

    ``insertInto`` matches by position, so the frame is first reordered and
    cast to the table's declared columns.
    """
    conformed = conform(df, table)
    if partition_cols:
        conformed = conformed.hint("rebalance", *partition_cols)
    conformed.write.insertInto(quote(table), overwrite=overwrite)
    return df.sparkSession.table(quote(table))


def publish_declared(
    df: DataFrame,
    table: str,
    columns: Sequence[tuple[str, str]],
    partition_col: str,
    location: str | None = None,
) -> DataFrame:
    """Declare the table if absent, then replace its rows by ``df``, matched by name.

    The table shows its old rows until the new ones are complete. Without a
    ``location`` a new table gets a fresh folder in its database.
    """
    spark = df.sparkSession
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    database, _, name = table.rpartition(".")
    root = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    declare_table(spark, table, columns, partition_col, location or f"{root}/{name}-{uuid.uuid4().hex}")
    finish_replacement(spark, table)
    replace_partitions(conform(df, table), table)
    return spark.table(quote(table))
