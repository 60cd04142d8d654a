"""Replacing partitions of a catalog table so that a stop loses no row.

The new contents are written to a fresh folder while the table still shows the
old ones. One catalog step then notes in the table's properties that this
folder replaces them. After it each partition is pointed at its new files, and
emptied partitions are dropped. A job that is stopped before the note leaves the
table as it was; after the note, ``finish_replacement`` brings it to the end. So
every job that changes a table calls that function before it reads the table.
One job at a time may change a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.session import small_reads
from lakecurate.sources.files import quote

#: Table property that holds a decided but unfinished replacement.
PENDING = "lakecurate.replacement"


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """The properties of a catalog table."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote(table)}").collect()}


def set_properties(spark: SparkSession, table: str, properties: Mapping[str, str]) -> None:
    """Sets table properties in one catalog step."""
    listed = ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {quote(table)} SET TBLPROPERTIES ({listed})")


def fresh_folder(spark: SparkSession, table: str) -> str:
    """A new folder beside the table's own, for its next contents."""
    rows = spark.sql(f"DESCRIBE FORMATTED {quote(table)}").where("col_name = 'Location'").collect()
    return f"{rows[-1]['data_type'].rstrip('/')}-{uuid.uuid4().hex}"


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The columns that the table is partitioned on, in order."""
    return [c.name for c in spark.catalog.listColumns(quote(table)) if c.isPartition]


def in_partitions(df: DataFrame, partitions: DataFrame) -> DataFrame:
    """The rows of ``df`` that lie in one of ``partitions``; NULL equals NULL.

    The list of partitions is small enough for a catalog to hold, so it is
    broadcast, and its values of the first column prune the scan.
    """
    first, *_ = partitions.columns
    values = [r[0] for r in partitions.select(first).distinct().collect()]
    known = F.col(first).isin([v for v in values if v is not None])
    pruned = df.where(known | F.col(first).isNull() if None in values else known)
    wanted = partitions.toDF(*[f"_wanted_{i}" for i in range(len(partitions.columns))])
    same = [F.col(c).eqNullSafe(F.col(w)) for c, w in zip(partitions.columns, wanted.columns)]
    return pruned.join(F.broadcast(wanted), reduce(lambda a, b: a & b, same), "left_semi")


def replace_partitions(
    rows: DataFrame,
    table: str,
    partitions: DataFrame | None = None,
    folder: str | None = None,
    properties: Mapping[str, str] | None = None,
    kept: DataFrame | None = None,
) -> None:
    """Makes ``rows`` the contents of the listed partitions of ``table``.

    ``partitions`` holds the partition columns; a listed partition without rows
    is dropped, and one not listed stays as it is. Without a list the whole
    table is replaced. ``properties`` are set on the table once all of its
    partitions are switched. ``folder`` takes the new files. ``kept`` are rows
    of the listed partitions that the table holds and shall go on to hold; they
    lie by partition already, so they are copied without a shuffle.
    """
    spark = rows.sparkSession
    if PENDING in table_properties(spark, table):
        raise RuntimeError(f"{table} has an unfinished replacement; finish it before reading the table")
    columns = partition_columns(spark, table)
    # An empty partition value is stored as NULL.
    texts = [c for c in columns if rows.schema[c].dataType.simpleString() == "string"]
    rows = rows.withColumns({c: F.nullif(c, F.lit("")) for c in texts})
    if partitions is None:
        partitions = spark.table(quote(table)).select(*columns).union(rows.select(*columns))
    partitions = partitions.withColumns({c: F.nullif(c, F.lit("")) for c in texts})
    folder = folder or fresh_folder(spark, table)
    # One row per partition of the table reaches the driver.
    listed = partitions.select(*columns).distinct().collect()
    kinds = [partitions.schema[c].dataType.simpleString() for c in columns]
    numbered = spark.createDataFrame(
        [(i, *p) for i, p in enumerate(listed)], ", ".join(["_part int", *[f"_key_{i} {k}" for i, k in enumerate(kinds)]])
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_key_{i}")) for i, c in enumerate(columns)])
    stored = [c for c in spark.table(quote(table)).columns if c not in columns]
    placed = rows.join(F.broadcast(numbered), same).select(*stored, "_part").hint("rebalance", "_part")
    if kept is None:
        placed.write.partitionBy("_part").parquet(f"{folder}/rows")
    else:
        with small_reads(spark):
            placed.union(kept.join(F.broadcast(numbered), same).select(*stored, "_part")).write.partitionBy("_part").parquet(f"{folder}/rows")
    filled = {r[0] for r in spark.read.schema(placed.schema).parquet(f"{folder}/rows").select("_part").distinct().collect()}
    decided = {
        "folder": folder,
        "properties": dict(properties or {}),
    }
    plan = [(i, i in filled, _specification(columns, p)) for i, p in enumerate(listed)]
    spark.createDataFrame(plan, "part int, filled boolean, specification string").coalesce(1).write.parquet(f"{folder}/plan")
    set_properties(spark, table, {PENDING: json.dumps(decided)})
    finish_replacement(spark, table)


def finish_replacement(spark: SparkSession, table: str) -> bool:
    """Completes a replacement that was decided but not finished; says whether there was one."""
    pending = table_properties(spark, table).get(PENDING)
    if not pending:
        return False
    decided = json.loads(pending)
    plan = spark.read.parquet(f"{decided['folder']}/plan").orderBy("part").collect()
    name = quote(table)
    filled = [(p["specification"], _literal(f"{decided['folder']}/rows/_part={p['part']}")) for p in plan if p["filled"]]
    if filled:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"PARTITION ({s}) LOCATION {f}" for s, f in filled))
    for specification, location in filled:
        spark.sql(f"ALTER TABLE {name} PARTITION ({specification}) SET LOCATION {location}")
    if emptied := [f"PARTITION ({p['specification']})" for p in plan if not p["filled"]]:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(emptied))
    if decided["properties"]:
        set_properties(spark, table, decided["properties"])
    spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ({_literal(PENDING)})")
    spark.catalog.refreshTable(name)
    return True


def unreferenced_folders(spark: SparkSession, table: str, files: DataFrame) -> DataFrame:
    """Folders among ``files`` that the table no longer reads: ``folder``, ``files``, ``bytes``, ``modified``.

    ``files`` is a listing as ``binaryFile`` gives it (``path``, ``length``,
    ``modificationTime``). Nothing is removed here; whoever runs the jobs decides
    when no reader needs the older contents any more.
    """
    used = spark.table(quote(table)).select(F.col("_metadata.file_path").alias("used")).distinct()
    folder = F.regexp_replace("path", "/[^/]*$", "")
    found = files.withColumn("folder", folder).join(used, F.url_decode("path") == F.url_decode("used"), "left")
    return (
        found.groupBy("folder")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("bytes"),
            F.max("modificationTime").alias("modified"),
            F.count("used").alias("in_use"),
        )
        .where("in_use = 0")
        .drop("in_use")
    )


def _literal(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _specification(columns: Sequence[str], values: Sequence[object]) -> str:
    return ", ".join(f"{quote(c)} = {_literal(v)}" for c, v in zip(columns, values))
