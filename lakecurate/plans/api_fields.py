"""Which fields API documents really carry, so that new ones are noticed."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import schemas
from lakecurate.plans.api import read_api_responses

# Executors may not have this package installed: ship this module's functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Paths that a task counts before it hands on what it has.
COUNTED_PATHS = 50_000

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def declared_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Every path of a schema, elements of an array under its path followed by ``[]``."""
    if isinstance(kind, T.ArrayType):
        return [f"{path}[]", *declared_paths(kind.elementType, f"{path}[]")]
    if not isinstance(kind, T.StructType):
        return []
    paths = {f"{path}.{f.name}" if path else f.name: f.dataType for f in kind.fields}
    return [p for name, inner in paths.items() for p in (name, *declared_paths(inner, name))]


def document_fields(document: dict) -> dict[tuple[str, str], int]:
    """How many values of each (path, type) a document holds."""
    found: dict[tuple[str, str], int] = {}
    waiting = [(key, value) for key, value in document.items()]
    while waiting:
        path, value = waiting.pop()
        key = path, _TYPES[type(value)]
        found[key] = found.get(key, 0) + 1
        if isinstance(value, dict):
            waiting += [(f"{path}.{k}", v) for k, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", v) for v in value]
    return found


def _not_json(text: str):
    raise ValueError(f"{text} is no JSON value")


def documents_of(body: str | None) -> list[dict]:
    """The objects of an array body, or a single object; none if the body isn't valid JSON."""
    try:
        value = json.loads(body or "", parse_constant=_not_json)
    except (ValueError, RecursionError):
        return []
    return [d for d in (value if isinstance(value, list) else [value]) if isinstance(d, dict)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[tuple[str, str], list[int]] = {}

    def counted() -> pa.RecordBatch:
        # A path may hold half of a character pair, which UTF-8 can't write.
        paths = [p.encode("utf-8", "replace").decode() for p, _ in total]
        columns = [paths, [t for _, t in total], [n for n, _ in total.values()], [d for _, d in total.values()]]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["path", "json_type", "occurrences", "documents"])

    for batch in batches:
        for body in batch.column(0).to_pylist():
            for document in documents_of(body):
                for key, n in document_fields(document).items():
                    sums = total.setdefault(key, [0, 0])
                    sums[0] += n
                    sums[1] += 1
            if len(total) > COUNTED_PATHS:
                yield counted()
                total.clear()
    yield counted()


def document_field_report(responses: DataFrame, schema: T.StructType = schemas.CUSTOMER_DOCUMENT) -> DataFrame:
    """One row per path and JSON type in the documents of successful responses.

    ``occurrences`` counts values and ``documents`` the documents that hold
    one; ``declared`` says whether ``schema`` has the path, whatever its type.
    A missing field isn't counted, an explicit null is.
    """
    bodies = responses.where(F.col("status") == 200).select("body")
    counted = bodies.mapInArrow(_count, "path string, json_type string, occurrences long, documents long")
    sums = [F.sum(c).alias(c) for c in ("occurrences", "documents")]
    return counted.groupBy("path", "json_type").agg(*sums).withColumn("declared", F.col("path").isin(declared_paths(schema)))


def run_document_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of all documents in the recorded responses of ``folder``."""
    return document_field_report(read_api_responses(spark, folder))


# DuckDB statement of the report over a view named api_responses.

DOCUMENT_FIELDS_SQL = f"""
WITH RECURSIVE docs AS (
  SELECT row_number() OVER () AS doc, d FROM (
    SELECT unnest(CASE WHEN json_type(body::JSON) = 'ARRAY' THEN from_json(body::JSON, '["JSON"]') ELSE [body::JSON] END) AS d
    FROM api_responses WHERE status = 200 AND json_valid(body)) WHERE json_type(d) = 'OBJECT'
),
found AS (
  SELECT doc, '' AS path, d AS v FROM docs
  UNION ALL
  SELECT doc, unnest(CASE WHEN json_type(v) = 'OBJECT'
                          THEN list_transform(json_keys(v), lambda k: CASE WHEN path = '' THEN k ELSE path || '.' || k END)
                          ELSE list_transform(from_json(v, '["JSON"]'), lambda e: path || '[]') END),
         unnest(CASE WHEN json_type(v) = 'OBJECT' THEN list_transform(json_keys(v), lambda k: json_extract(v, '$."' || k || '"'))
                     ELSE from_json(v, '["JSON"]') END)
  FROM found WHERE json_type(v) IN ('OBJECT', 'ARRAY')
)
SELECT path, CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT doc) AS documents,
       path IN ({", ".join(f"'{p}'" for p in declared_paths(schemas.CUSTOMER_DOCUMENT))}) AS declared
FROM found WHERE path <> '' GROUP BY ALL
"""
