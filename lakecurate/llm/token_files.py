"""Token ids as compact files: canonical Huffman codes in independent blocks.

Ids are counted over all documents, and a length-limited canonical Huffman
code is built from the counts. Documents are laid out in ascending id order.
Each row of the Parquet files holds a run of documents as one bit string, with
the bit offset of every block of ``BLOCK_IDS`` ids, so that all blocks of a
row decode side by side through one lookup table, and any block on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.bpe import tokenizer_file
from lakecurate.llm.pieces import binary_array, piece_encoder
from lakecurate.llm.scan import buffers
from lakecurate.session import run_folder

#: Ids between two bit offsets, ids that a row of the files gathers at least, longest code.
BLOCK_IDS, ROW_IDS, CODE_BITS = 512, 1 << 19, 16
#: Bytes of text encoded at once.
TEXT_BYTES = 4 << 20


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits (package-merge); 0 where a count is 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, packages = [], leaves[:0]
    for _ in range(limit):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        weights = weights[order][: len(order) // 2 * 2]
        packages = weights[::2] + weights[1::2]
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Code:
    """A canonical code: its lengths say everything."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.bits = max(1, int(self.lengths.max(initial=1)))
        used = np.flatnonzero(self.lengths)
        used = used[np.argsort(self.lengths[used], kind="stable")]
        room = np.int64(1) << (self.bits - self.lengths[used])
        first = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[used] = first >> (self.bits - self.lengths[used])
        self.table = np.zeros(1 << self.bits, dtype=np.int64)
        self.table[: room.sum()] = np.repeat(used, room)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit string of ``ids`` and the bit offset of each block."""
        size = self.lengths[ids]
        at = np.cumsum(size) - size
        placed = self.codes[ids] << (64 - (at & 31) - size).astype(np.uint64)
        word, n = at >> 5, int((at[-1] + size[-1]) >> 5) + 3 if len(ids) else 2
        # Codes never share bits, so sums below 2^32 are exact as doubles.
        out = np.bincount(word, (placed >> np.uint64(32)).astype(np.float64), n)
        out += np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
        return out.astype(">u4").tobytes(), at[::BLOCK_IDS]

    def unpack(self, bits: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids, all blocks decoded in step."""
        words = np.frombuffer(bits, dtype=">u4").astype(np.uint64)
        out = np.zeros((BLOCK_IDS, len(offsets)), dtype=np.uint32)
        at, last = offsets.astype(np.int64), (len(words) - 2) * 32
        for i in range(min(BLOCK_IDS, count)):
            word = at >> 5
            seen = (words[word] << np.uint64(32)) | words[word + 1]
            ids = self.table[(seen << (at & 31).astype(np.uint64)) >> np.uint64(64 - self.bits)]
            out[i] = ids
            at = np.minimum(at + self.lengths[ids], last)  # the last block may end early
        return out.T.ravel()[:count]


def write_token_files(
    docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encodes every text, appends ``end_id`` to each and writes the ids under ``path``.

    ``path/ids`` holds the rows described above in ascending order of the id
    column (nulls first), ``path/code`` the code length of every id in use. A
    null text counts as empty, so only its end id is stored; repeated rows are
    stored as often as they occur; an empty table gives empty files.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    shipped = spark.sparkContext.broadcast(tokenizer_json)  # a vocabulary file, a few MB
    dtype = piece_encoder(tokenizer_json).dtype

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_encoder(shipped.value)
        for batch in batches:
            for row, texts in buffers(batch.column(1), TEXT_BYTES):
                ids = binary_array(*pieces.encode(texts, end_id))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), ids], names=["id", "ids"])

    staged = run_folder(spark, "token-ids")
    encoded = docs.select(F.col(id_column).alias("id"), text_column).mapInArrow(encode, f"id {kind}, ids binary")
    encoded.write.option("compression", "zstd").parquet(staged)
    encoded = spark.read.schema(encoded.schema).parquet(staged)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for _, ids in buffers(batch.column(0)):
                seen = np.bincount(np.frombuffer(b"".join(ids), dtype=dtype), minlength=len(total))
                seen[: len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])

    # At most one row per entry of the vocabulary reaches the driver.
    counted = encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    tokens = counted["token"].to_numpy()
    counts = np.zeros(int(tokens.max(initial=0)) + 1, dtype=np.int64)
    counts[tokens] = counted["n"].to_numpy()
    lengths = code_lengths(counts, max(CODE_BITS, int(np.count_nonzero(counts)).bit_length()))
    used = np.flatnonzero(lengths)
    spark.createDataFrame(
        pa.table({"token": pa.array(used, pa.int64()), "length": pa.array(lengths[used], pa.int64())})
    ).coalesce(1).write.parquet(f"{path}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, shard, before = Code(lengths), TaskContext.get().partitionId(), 0
        keys: list[pa.Array] = []
        run: list[bytes] = []

        def row() -> pa.RecordBatch:
            nonlocal before
            sizes = np.array([len(r) // dtype.itemsize for r in run])
            bits, offsets = code.pack(np.frombuffer(b"".join(run), dtype=dtype))
            ids = pa.chunked_array(keys).combine_chunks()
            values = [[shard], [before], pa.ListArray.from_arrays([0, len(ids)], ids), [sizes], [offsets], [bits]]
            before += int(sizes.sum())
            keys.clear()
            run.clear()
            return pa.RecordBatch.from_arrays(
                [v if isinstance(v, pa.Array) else pa.array(v) for v in values],
                names=["shard", "before", "ids", "sizes", "offsets", "bits"],
            )

        size = 0
        for batch in batches:
            for first, ids in buffers(batch.column(1), ROW_IDS * dtype.itemsize // 4):
                keys.append(batch.column(0).slice(first, len(ids)))
                run += ids
                size += sum(map(len, ids)) // dtype.itemsize
                if size >= ROW_IDS:
                    yield row()
                    size = 0
        if run:
            yield row()

    (
        encoded.repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(pack, f"shard long, before long, ids array<{kind}>, sizes array<long>, offsets array<long>, bits binary")
        .write.option("compression", "uncompressed")
        .parquet(f"{path}/ids")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the files under ``path``.

    Returns one row per stored document: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers).
    """
    stored = spark.read.parquet(f"{path}/ids")
    kind = stored.schema["ids"].dataType.elementType.simpleString()
    table = spark.read.parquet(f"{path}/code").toArrow()
    lengths = np.zeros(max(table["token"].to_pylist(), default=0) + 1, dtype=np.int64)
    lengths[table["token"].to_numpy()] = table["length"].to_numpy()
    # One row per file: the ids that it holds.
    shards = stored.groupBy("shard").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, x) -> a + x)")).alias("n")).toPandas()
    shards = shards.sort_values("shard")
    starts = dict(zip(shards["shard"].tolist(), (shards["n"].cumsum() - shards["n"]).tolist()))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                shard, before, ids, sizes, offsets, bits = (c[i] for c in batch.columns)
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                data = code.unpack(bits.as_py(), offsets.values.to_numpy(), int(ends[-1])).astype("<u4").tobytes()
                start = starts[shard.as_py()] + before.as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values,
                        pa.array(start),
                        pa.array(sizes),
                        pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return stored.select("shard", "before", "ids", "sizes", "offsets", "bits").mapInArrow(
        unpack, f"doc_id {kind}, start long, n_tokens long, ids binary"
    )


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files, reads them back and returns a checksum per document."""
    path = run_folder(spark, "token-files")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
