"""Fetching all pages of an unreliable API, over as many runs as it takes.

Every answer is stored as it arrives, body unchanged. What is still to be asked
follows from the stored answers alone, so a run that was stopped goes on where it
ended and never asks for a finished page again.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate.sources.http import fetch_urls

#: Requests per page, over all runs, and seconds before the second round of requests (doubled for each further one).
MOST_REQUESTS, PAUSE = 8, 1.0


def is_json_list_or_object(body: Column) -> Column:
    """Whether a text is one whole JSON array or object."""
    # As the value of a field, the text must be complete: what follows it is an error.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    whole = F.from_json(F.concat(F.lit('{"d":'), body, F.lit("}")), "d string", strict)["d"].isNotNull()
    return F.coalesce(whole & body.rlike(r"^[ \t\r\n]*[\[{]"), F.lit(False))


def outcome(status: Column, body: Column) -> Column:
    """What an answer means: ``fetched``, ``empty`` or ``failed``."""
    fetched = (status == 200) & is_json_list_or_object(body)
    return F.when(fetched, "fetched").when(status == 204, "empty").otherwise("failed")


def fetch_resumably(
    spark: SparkSession,
    addresses: DataFrame,
    answers: str,
    request: Callable[[DataFrame], DataFrame] = fetch_urls,
    most_requests: int = MOST_REQUESTS,
    pause: float = PAUSE,
) -> DataFrame:
    """Ask for every distinct address in column ``url`` until it is answered for good.

    ``request`` takes rows of ``url`` and ``requests`` (those made before) and
    returns one answer for each at most: ``url``, ``status``, ``body`` and any
    further columns. An answer is final if it has status 204, or 200 and a body
    of valid JSON. Other pages are asked again, after growing pauses, up to
    ``most_requests`` times or until no page gets an answer any more.

    The folder ``answers`` keeps all answers between runs; it belongs to one set
    of addresses. Returns one row per address that was answered: ``url``,
    ``outcome``, ``requests`` and the columns of its last answer. NULL addresses
    are left out.
    """
    addresses = addresses.select("url").where("url is not null").distinct()

    def ask(pending: DataFrame) -> DataFrame:
        made = pending.select(F.col("url").alias("asked"), F.col("requests").alias("before"))
        answered = request(pending).join(made, F.col("url") == F.col("asked"))
        return answered.withColumns({"requests": F.col("before") + 1, "outcome": outcome(F.col("status"), F.col("body"))}).drop("asked", "before")

    first = addresses.withColumn("requests", F.lit(0))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in ask(first.limit(0)).schema.fields])
    # An empty write creates the folder of a first run and adds nothing to a later one.
    spark.createDataFrame([], schema).write.mode("append").parquet(answers)
    had = -1
    for turn in range(most_requests + 1):
        stored = spark.read.schema(schema).parquet(answers)
        state = stored.groupBy("url").agg(F.max("requests").alias("requests"), F.bool_and(F.col("outcome") == "failed").alias("open"))
        count = stored.count()
        pending = addresses.join(state, "url", "left").where("open is null or open")
        pending = pending.select("url", F.coalesce("requests", F.lit(0)).alias("requests")).where(F.col("requests") < most_requests)
        if count == had or pending.isEmpty():
            break
        if turn:
            time.sleep(pause * 2 ** (turn - 1))
        had = count
        ask(pending).select(*schema.names).write.mode("append").parquet(answers)
    last = spark.read.schema(schema).parquet(answers)
    newest = last.groupBy(F.col("url").alias("page")).agg(F.max("requests").alias("made"))
    same = (F.col("url") == F.col("page")) & (F.col("requests") == F.col("made"))
    rest = [c for c in schema.names if c not in ("url", "outcome", "requests")]
    return last.join(newest, same).select("url", "outcome", "requests", *rest)
