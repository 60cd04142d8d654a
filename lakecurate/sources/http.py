"""Fetching many URLs on executors.

A table of URLs is spread over tasks and each task fetches its URLs with a
per-request timeout, emitting one row per URL with the HTTP status, the body
decoded as UTF-8 and the error text, if any. Nothing passes through the
driver. Task retries repeat requests, so callers land the results (for
instance with ``parquet_stage``) before parsing them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors may not have this package installed: ship the functions of this
# module with each task instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "url string, status int, body string, error string"

DEFAULT_TIMEOUT = 10.0


def urllib_transport(url: str, timeout: float) -> tuple[int, bytes]:
    """GET ``url`` with the standard library; returns (status, body bytes)."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return int(getattr(resp, "status", 200) or 200), resp.read()
    except urllib.error.HTTPError as e:
        return int(e.code), e.read() or b""


def _fetcher(transport: Callable[[str, float], tuple[int, bytes]], timeout: float, fail_on_error: bool):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = batch.column(0).to_pylist()
            out_status, out_body, out_err = [], [], []
            for url in urls:
                status, body, err = None, None, None
                try:
                    status, raw = transport(url, timeout)
                    body = raw.decode("utf-8") if raw is not None else None
                    if status != 200:
                        err = f"HTTP {status}"
                except Exception as e:
                    err = f"{type(e).__name__}: {e}"
                if err and fail_on_error:
                    raise RuntimeError(f"fetching {url} failed: {err}")
                out_status.append(status)
                out_body.append(body)
                out_err.append(err)
            yield pa.RecordBatch.from_arrays(
                [pa.array(urls, pa.string()), pa.array(out_status, pa.int32()),
                 pa.array(out_body, pa.string()), pa.array(out_err, pa.string())],
                names=["url", "status", "body", "error"],
            )

    return fetch


def fetch_urls(
    urls: DataFrame,
    url_col: str = "url",
    transport: Callable[[str, float], tuple[int, bytes]] | None = None,
    timeout: float = DEFAULT_TIMEOUT,
    partitions: int | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Fetch every URL of ``urls`` on executors; one output row per input URL.

    ``transport(url, timeout) -> (status, body)`` does the request (the
    standard-library client by default, which also reads ``file:`` URLs).
    A non-200 status or an exception is recorded in ``error``; with
    ``fail_on_error`` it fails the job instead. The URLs are dealt evenly to
    ``partitions`` tasks, four for each core of the cluster if not given, since
    even a short list of URLs takes long to fetch.
    """
    transport = transport or urllib_transport
    src = urls.select(F.col(url_col).cast("string").alias("url"))
    src = src.repartition(partitions or 4 * urls.sparkSession.sparkContext.defaultParallelism)
    return src.mapInArrow(_fetcher(transport, timeout, fail_on_error), FETCH_SCHEMA)
