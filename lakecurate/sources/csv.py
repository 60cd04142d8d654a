"""Reading large CSV files with many tasks although quoted values span lines.

A line break is inside a value if an odd number of quotes stands before it. So
a first pass counts the quotes of every block of a file, which tells for each
block whether it begins inside a value. Then every task joins the lines of its
blocks to whole records by itself; only records that cross from one block to the
next are put together afterwards.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors may not have this package installed: ship this module's functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Quotes are escaped by doubling, blanks are kept; no exported text is the null character.
OPTIONS = {"escape": '"', "quote": '"', "nullValue": "\x00", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

_RECORDS = "file string, block long, part int, header boolean, text string"


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, int, pa.Array]]:
    """(file, block, lines) for each run of lines of one block."""
    files, blocks, lines = batch.columns
    files = files.dictionary_encode()
    keys = np.stack([files.indices.to_numpy(), blocks.to_numpy()])
    edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(lines)]
    for a, b in zip(edges, edges[1:]):
        if a < b:
            yield files[a].as_py(), blocks[a].as_py(), lines.slice(a, b - a)


def _quotes(lines: pa.Array) -> np.ndarray:
    return pc.count_substring(lines, '"').to_numpy()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[tuple[str, int], int] = {}
    for batch in batches:
        for file, block, lines in _blocks(batch):
            total[file, block] = total.get((file, block), 0) + int(_quotes(lines).sum())
    names = ["file", "block", "quotes"]
    columns = [pa.array([k[0] for k in total], pa.string()), pa.array([k[1] for k in total], pa.int64()), pa.array(total.values(), pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, names=names)


def _joiner(open_blocks: set[tuple[str, int]]):
    """Joins lines to records; ``part`` is 0 for whole ones, 1 for the rest of an earlier block's, 2 for one that goes on."""

    def rows(at: tuple[str, int], part: int, texts: list[str], header: bool = False) -> pa.RecordBatch:
        kinds = {"file": pa.string(), "block": pa.int64(), "part": pa.int32(), "header": pa.bool_()}
        columns = [pa.array([v] * len(texts), k) for v, k in zip((*at, part, header), kinds.values())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*kinds, "text"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, inside, rest, header, waiting = None, False, False, False, []
        for batch in batches:
            for *key, lines in _blocks(batch):
                if at != tuple(key):
                    if waiting:
                        yield rows(at, 1 if rest else 2, ["\n".join(waiting)], header)
                    at = tuple(key)
                    inside = rest = at in open_blocks
                    header, waiting = at[1] == 0, []
                texts = lines.to_pylist()
                after = (np.cumsum(_quotes(lines)) + inside) % 2 == 1
                begins = [0, *(np.flatnonzero(~after) + 1).tolist()]
                if len(begins) <= len(texts) or waiting:  # else every line is a record
                    texts = waiting + texts
                    begins = [0, *(b + len(waiting) for b in begins[1:])]
                    waiting = texts[begins[-1] :]
                    texts = ["\n".join(texts[a:b]) for a, b in zip(begins, begins[1:])]
                if rest and texts:
                    yield rows(at, 1, texts[:1])
                    texts, rest = texts[1:], False
                while header and texts:
                    header = texts[0] in ("", "\r")
                    yield rows(at, 0, texts[:1], True)
                    texts = texts[1:]
                yield rows(at, 0, texts)
                inside = bool(after[-1])
        if waiting:
            yield rows(at, 1 if rest else 2, ["\n".join(waiting)], header)

    return join


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path`` as ``text``; ``header`` is true for the first one of a file.

    Quotes must stand around values only, doubled inside them, as spreadsheets
    and Spark write them. A file that ends inside quotes raises a ValueError.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    counted = lines.mapInArrow(_count, "file string, block long, quotes long").groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    in_file = Window.partitionBy("file").orderBy("block")
    odd = counted.select("file", "block", (F.sum("quotes").over(in_file) % 2 == 1).alias("odd"), F.lead("block").over(in_file).alias("next"))
    # One row per block that ends inside a value reaches the driver.
    cut = odd.where("odd").select("file", "next").collect()
    if unfinished := [r["file"] for r in cut if r["next"] is None]:
        raise ValueError(f"{unfinished[0]} ends inside a quoted value")
    open_blocks = {(r["file"], r["next"]) for r in cut}
    parts = lines.mapInArrow(_joiner(open_blocks), _RECORDS)
    whole = parts.where("part = 0").select("header", "text")
    if open_blocks:
        edges = parts.where("part > 0")
        order = Window.partitionBy("file").orderBy("block", "part")
        edges = edges.withColumn("record", F.sum((F.col("part") == 2).cast("int")).over(order))
        pieces = F.array_sort(F.collect_list(F.struct("block", "text")))
        joined = edges.groupBy("file", "record").agg(F.bool_or("header").alias("header"), F.array_join(pieces["text"], "\n").alias("text"))
        whole = whole.union(joined.select("header", "text"))
    return whole.select("header", F.regexp_replace("text", "\r$", "").alias("text")).where("text <> ''")


def csv_scan_split(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV files with a header row, each read by as many tasks as it has blocks.

    Gives the rows of ``csv_scan`` with the same schema. Counting the quotes is a
    small job of its own, which runs when this function is called.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    records = csv_records(spark, path).where("not header")
    return records.select(F.from_csv("text", schema.toDDL(), OPTIONS).alias("r")).select("r.*")
