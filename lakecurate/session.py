"""Where a job keeps its working files.

Staging folders, landing zones, streaming checkpoints and published tables go
under one shared root. On a cluster that root is the folder the session names
in ``spark.checkpoint.dir`` (it must be on a file system every executor can
reach). Only a local session without that setting gets a private temporary
folder, which is also registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation, SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    return path or None


def work_root(spark: SparkSession) -> str:
    """Shared root folder for this session's working files."""
    path = _checkpoint_dir(spark)
    if path:
        return path.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster session needs a shared folder there"
        )
    path = tempfile.mkdtemp(prefix="lakecurate-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused by another run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder for state a job keeps across runs (tables, checkpoints)."""
    return f"{work_root(spark)}/{job}"


def run_timestamp() -> datetime:
    """One load instant per run, fixed on the driver before any action."""
    return datetime.now(timezone.utc).replace(tzinfo=timezone.utc)


def run_concurrently(*actions):
    """Run independent Spark actions as concurrent jobs; return their results.

    Each action is submitted from its own driver thread, so the scheduler can
    fill free executor slots with tasks of all of them. The first failure is
    raised after every action has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Lets each task inside read at most 16 MB of files.

    For rows that are written by partition value as they are read: a task sorts
    all that it reads.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "16m")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def observed(observation: Observation) -> dict:
    """Metrics of an observed write; empty if Spark knew the input to be empty and did not run it."""
    try:
        return observation.get
    except Py4JJavaError:
        return {}


def warehouse_location(spark: SparkSession, database: str) -> str:
    """Where a database created by a job keeps its tables: in the session's warehouse.

    The warehouse (``spark.sql.warehouse.dir``) is the same for every session,
    unlike checkpoint folders, which may be cleaned up.
    """
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}.db"
