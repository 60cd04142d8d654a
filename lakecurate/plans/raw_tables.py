"""External tables over the raw JSON landing folders.

The customer and engagement sources land as line-delimited JSON. Declaring
them as external tables with the declared nested schemas lets SQL users query
the raw zone directly; the tables never own the files, and declaring them
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate import schemas
from lakecurate.sinks.files import ensure_database
from lakecurate.sources.files import quote, register_external_json

RAW_TABLES = {
    "customer_records": schemas.CUSTOMER_DOCUMENT,
    "engagement_records": schemas.ENGAGEMENT_RECORD,
}


def register_raw_tables(
    spark: SparkSession, database: str, locations: dict[str, str], database_location: str | None = None
) -> DataFrame:
    """Declare each raw table over its folder, idempotently; return (table, location, rows).

    ``locations`` maps a raw table name (a key of ``RAW_TABLES``) to its JSON
    folder. The row counts are read through the registered tables.
    """
    ensure_database(spark, database, database_location)
    summaries = []
    for name, location in locations.items():
        table = f"{database}.{name}"
        df = register_external_json(spark, table, RAW_TABLES[name], location)
        summaries.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table"), F.lit(location).alias("location"), "rows"
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def raw_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A registered raw table."""
    return spark.table(quote(f"{database}.{name}"))
