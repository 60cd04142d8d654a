"""Streaming ingest of API responses into a current-transactions table.

Each micro-batch lands its responses unchanged, quarantines failures, parses
the documents and merges their transactions into the stored table by
(customer_id, txn_id). The newest version wins by (fetched_at, request_id,
doc_index, position in the document), so a late response with an older
receive time never overrides a newer one, and a transaction missing from a
newer document is kept. The merge is a "keep the greatest version" over the
union of stored and new rows: applying a batch twice gives the same table,
which makes a replayed batch harmless.

Every batch writes its newest versions to a folder of its own and never touches
what an earlier batch wrote, so a stop at any point leaves all rows, and the
replayed batch just replaces its folder. Every ``SNAPSHOT_BATCHES`` batches the
merged table is stored as a snapshot. Readers merge the last complete snapshot
with the batches after it. The last two snapshots and the batches after the
older one stay; what comes before is removed by the run that wrote it, so a
long-running stream keeps about two copies of the table. Landed responses and
quarantined ones always stay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecurate.plans.api import parse_bodies

TXN_COLUMNS = [
    "customer_id",
    "txn_id",
    "amount",
    "currency",
    "category",
    "txn_timestamp",
    "status",
    "request_id",
    "fetched_at",
]

#: Batches between two snapshots of the merged table.
SNAPSHOT_BATCHES = 50


@dataclass
class LandingStreamPaths:
    """Folders of the streaming API ingest."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def table(self) -> str:
        return f"{self.root}/transactions"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def document_transactions(docs: DataFrame) -> DataFrame:
    """The newest version of each (customer_id, txn_id) among parsed documents."""
    elems = docs.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "request_id", "fetched_at", "doc_index",
        F.posexplode("transactions").alias("pos", "t"),
    ).where(F.col("t.txn_id").isNotNull())
    version = F.struct("fetched_at", "request_id", "doc_index", "pos")
    payload = F.struct(
        F.col("t.amount").alias("amount"),
        F.col("t.currency").alias("currency"),
        F.col("t.category").alias("category"),
        F.col("t.timestamp").alias("txn_timestamp"),
        F.col("t.status").alias("status"),
        "request_id",
        "fetched_at",
        "doc_index",
        "pos",
    )
    return (
        elems.groupBy("customer_id", F.col("t.txn_id").alias("txn_id"))
        .agg(F.max_by(payload, version).alias("p"))
        .select("customer_id", "txn_id", "p.*")
    )


def newest_versions(rows: DataFrame) -> DataFrame:
    """Keep the greatest version per (customer_id, txn_id)."""
    version = F.struct("fetched_at", "request_id", "doc_index", "pos")
    payload = F.struct(*[F.col(c) for c in rows.columns if c not in ("customer_id", "txn_id")])
    return rows.groupBy("customer_id", "txn_id").agg(F.max_by(payload, version).alias("p")).select(
        "customer_id", "txn_id", "p.*"
    )


def _complete(spark: SparkSession, folder: str) -> dict[int, str]:
    """The finished ``batch=<n>`` folders under ``folder``, by batch number."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(s.getPath().getParent()) for s in fs.globStatus(path) or []]
    return {int(p.rpartition("batch=")[2]): p for p in found}


def _merged(spark: SparkSession, paths: LandingStreamPaths, until: int | None = None) -> DataFrame:
    """All newest versions up to batch ``until``, from the last snapshot before it on."""
    batches, snapshots = _complete(spark, paths.table), _complete(spark, paths.snapshots)
    last = max((n for n in snapshots if until is None or n < until), default=-1)
    parts = [p for n, p in batches.items() if n > last and (until is None or n <= until)]
    parts += [snapshots[last]] if last >= 0 else []
    return newest_versions(spark.read.parquet(*parts))


def _remove_covered(spark: SparkSession, paths: LandingStreamPaths, written: dict[str, int]) -> None:
    """Removes those of the ``written`` folders that the last but one complete snapshot covers.

    ``written`` maps folders that this run has written to their batch numbers.
    """
    complete = sorted(_complete(spark, paths.snapshots))
    if len(complete) < 2:
        return
    for folder, batch in list(written.items()):
        if batch < complete[-2] or (batch == complete[-2] and folder.startswith(f"{paths.table}/")):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            del written[folder]


def _batch_writer(paths: LandingStreamPaths, snapshot_batches: int):
    written: dict[str, int] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landing = f"{paths.landing}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(landing)
        landed = spark.read.parquet(landing)
        docs, quarantine = parse_bodies(landed)
        quarantine.write.mode("overwrite").parquet(f"{paths.quarantine}/batch={batch_id}")
        folder = f"{paths.table}/batch={batch_id}"
        document_transactions(docs).write.mode("overwrite").parquet(folder)
        written[folder] = batch_id
        if (batch_id + 1) % snapshot_batches == 0:
            snapshot = f"{paths.snapshots}/batch={batch_id}"
            _merged(spark, paths, batch_id).write.mode("overwrite").parquet(snapshot)
            written[snapshot] = batch_id
            _remove_covered(spark, paths, written)

    return write


def start_landing_ingest(
    responses: DataFrame,
    paths: LandingStreamPaths,
    snapshot_batches: int = SNAPSHOT_BATCHES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream with its checkpoint."""
    writer = responses.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        _batch_writer(paths, snapshot_batches)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_transactions(spark: SparkSession, paths: LandingStreamPaths) -> DataFrame:
    """The current transaction table."""
    return _merged(spark, paths).select(*TXN_COLUMNS)


def run_landing_ingest(spark: SparkSession, responses: DataFrame, paths: LandingStreamPaths) -> DataFrame:
    """Process all available responses, then return the current transactions."""
    start_landing_ingest(responses, paths).awaitTermination()
    return read_transactions(spark, paths)


# DuckDB statement of the final transaction table over a view named
# api_responses: the newest element per (customer_id, txn_id) of all parsed
# documents.

from lakecurate.plans.api import PARSED_DOCUMENTS_SQL

CURRENT_TRANSACTIONS_SQL = f"""
WITH d AS ({PARSED_DOCUMENTS_SQL}),
e AS (
  SELECT d.customer_id, d.request_id, d.fetched_at, d.doc_index, i AS pos, d.transactions[i] AS t
  FROM d, range(1, coalesce(len(d.transactions), 0) + 1) r(i)
  WHERE d.customer_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, t.txn_id
                               ORDER BY fetched_at DESC, request_id DESC, doc_index DESC, pos DESC) AS rn
  FROM e WHERE t.txn_id IS NOT NULL
)
SELECT customer_id, t.txn_id AS txn_id, t.amount AS amount, t.currency AS currency, t.category AS category,
       t.timestamp AS txn_timestamp, t.status AS status, request_id, fetched_at
FROM ranked WHERE rn = 1
"""
