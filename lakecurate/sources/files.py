"""File and catalog sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``.

    With a ``schema`` the declared columns are read (in declared order) and the
    file footers are not trusted for types.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def json_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Line-delimited JSON from a file or folder.

    Without a schema Spark infers one (an extra pass over the data). With a
    declared schema a malformed line keeps its text in ``_corrupt_record`` so
    that it can be counted instead of silently becoming an all-NULL row.
    """
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
        reader = reader.schema(with_corrupt).option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    return reader.json(path)


def split_corrupt(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a JSON scan into (good rows without the corrupt column, corrupt rows)."""
    if CORRUPT_COLUMN not in df.columns:
        return df, df.limit(0)
    good = df.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = df.where(F.col(CORRUPT_COLUMN).isNotNull()).select(CORRUPT_COLUMN)
    return good, bad


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """CSV with a header row.

    Quotes are escaped by doubling (the common spreadsheet dialect), blanks
    around values are kept, and ``multiLine`` lets quoted values span lines.
    Without a schema the column types are inferred (an extra pass).
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # An empty field is null and "" an empty string; no exported text is this character.
        .option("nullValue", "\x00")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def table_scan(spark: SparkSession, table: str, where: str | None = None) -> DataFrame:
    """A catalog table; a predicate on its partition column prunes partitions."""
    df = spark.table(table)
    return df.where(where) if where else df


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The tables of a database, as ``SHOW TABLES`` lists them."""
    return spark.sql(f"SHOW TABLES IN {quote(database)}")


def quote(identifier: str) -> str:
    """Back-quote a possibly qualified identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in identifier.split("."))


def register_external_json(
    spark: SparkSession, table: str, schema: T.StructType, location: str
) -> DataFrame:
    """Declare an external JSON table over ``location``, idempotently.

    The table does not own the files: dropping it leaves them in place, and
    declaring it again when it exists changes nothing.
    """
    db = table.split(".")[0] if "." in table else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(table)} ({schema.toDDL()}) USING json "
        f"LOCATION '{location}'"
    )
    return spark.table(table)
