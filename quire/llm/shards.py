"""Write a corpus as token ids in training order, in binary shards of fixed-stride records.

Documents are encoded, joined and cut into sequences of equal length. A keyed Feistel network
is a permutation of the numbers below a power of four; walking its cycles until the result is
small enough makes it one of the sequence numbers (Black and Rogaway 2002). It gives every
sequence its slot in the training order without sorting or storing an order, and the
same key gives the same order again.

A shard holds one range of slots in ascending order. Slot s stands in shard ``s //
shard_records`` at byte ``s % shard_records * stride``, so training reads files from front to back
and resumes anywhere. Spark's own writer commits the files, on any file system it can reach.
"""

from __future__ import annotations

import base64
import json
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

ROUNDS = 4

# How byte-level BPE splits a text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class TextEncoder:
    """Byte-level BPE with the merge ranks of a ``.tiktoken`` file; ids fit into 16 bits."""

    def __init__(self, rank_file: bytes):
        from tiktoken import Encoding

        self.rank_file = rank_file
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.end_of_text = len(ranks)
        if self.end_of_text >= 1 << 16:
            raise ValueError(f"{len(ranks)} ids do not fit into 16 bits")
        self.ids = Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __reduce__(self):
        return TextEncoder, (self.rank_file,)

    def document(self, text: str) -> bytes:
        """The ids of a text and an end mark as little-endian 16-bit numbers."""
        ids = self.ids(text)
        return struct.pack(f"<{len(ids) + 1}H", *ids, self.end_of_text)


def shuffled(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The keyed permutation of ``range(count)`` at ``numbers``."""
    half = max(1, -(-max(1, count - 1).bit_length() // 2))
    mask = np.uint64((1 << half) - 1)
    keys = [np.uint64(xxh64_intdigest(f"{key}:{n}") | 1) for n in range(ROUNDS)]

    def step(values: np.ndarray) -> np.ndarray:
        left, right = values >> np.uint64(half), values & mask
        for own in keys:
            mixed = (right + own) * own
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(64 - half) & mask)
        return left << np.uint64(half) | right

    found = step(numbers.astype(np.uint64))
    while (outside := found >= count).any():
        found[outside] = step(found[outside])
    return found.astype(np.int64)


class Shards(NamedTuple):
    """Where shards are and how they are laid out.

    A record is the slot (8 bytes) and the number of ids (4 bytes), both big-endian, ``length``
    little-endian 16-bit ids, padded with zeros, and a line feed.
    """

    path: str
    sequences: int
    length: int
    shard_records: int

    @property
    def stride(self) -> int:
        return 12 + 2 * self.length + 1


def _sequences(texts: Iterator[pa.RecordBatch], encoder: TextEncoder, length: int) -> Iterator[list[bytes]]:
    """The ids of a task's documents, each with an end mark, in lists of sequences; only the last may be short."""
    size, rest = 2 * length, b""
    for batch in texts:
        for at in range(0, batch.num_rows, 200):
            joined = rest + b"".join(encoder.document(t.as_py() or "") for t in batch.column(0).slice(at, 200))
            whole = len(joined) - len(joined) % size
            yield [joined[i : i + size] for i in range(0, whole, size)]
            rest = joined[whole:]
    yield [rest] if rest else []


def write_shards(
    docs: DataFrame, path: str, rank_file: str, length: int = 1024, shard_records: int = 8192, key: int = 42
) -> Shards:
    """Encode ``docs`` and write its sequences in training order to the new folder ``path``.

    Each document is followed by an end mark; null and empty texts are an end mark alone.
    Documents are encoded twice, once to number the sequences and once to write them, which
    takes less room than keeping them. ``docs`` must therefore give the same rows in the same order
    again, as a stored table does; the job fails if the number of sequences differs.
    """
    spark = docs.sparkSession
    with open(rank_file, "rb") as ranks:
        shared = spark.sparkContext.broadcast(TextEncoder(ranks.read()))
    texts = docs.select("text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = sum(len(shared.value.ids(t.as_py() or "")) + 1 for batch in batches for t in batch.column(0))
        yield pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()], "found": [-(-ids // length)]})

    counts = dict(texts.mapInArrow(counted, "task bigint, found bigint").collect())
    tasks = sorted(counts)
    first = dict(zip(tasks, np.cumsum([0, *(counts[t] for t in tasks)]).tolist()))
    total = sum(counts.values())
    layout = Shards(path, total, length, shard_records)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        number, size = first.get(task, 0), 2 * length
        for found in _sequences(batches, shared.value, length):
            slots = shuffled(np.arange(number, number + len(found)), total, key) if found else np.empty(0, np.int64)
            number += len(found)
            records = [struct.pack(">qi", s, len(ids) // 2) + ids.ljust(size, b"\0") for s, ids in zip(slots.tolist(), found)]
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(records, pa.binary())], ["slot", "record"])
        if number != first.get(task, 0) + counts.get(task, 0):
            raise RuntimeError("the documents changed while they were written")

    shard = F.floor(F.col("slot") / shard_records).cast("int")
    (
        texts.mapInArrow(placed, "slot bigint, record binary")
        .repartitionById(max(1, -(-total // shard_records)), shard)
        .sortWithinPartitions("slot")
        .select(F.col("record").cast("string"))
        .write.text(path)
    )
    spark.createDataFrame([(json.dumps(layout._asdict()),)], "value string").coalesce(1).write.text(f"{path}/_layout")
    return layout


def read_shards(spark: SparkSession, shards: Shards, from_slot: int = 0) -> DataFrame:
    """``slot, shard, n_tokens, tokens`` from ``from_slot`` on; ``tokens`` are the ids as stored, without padding."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(shards.path)
    at = F.col("record") * shards.stride
    number = lambda start, size: F.conv(F.hex(F.substring("content", at + start, F.lit(size))), 16, 10).cast("bigint")
    return (
        files.where("length > 0")
        .select("content", F.explode(F.sequence(F.lit(0), (F.col("length") / shards.stride).cast("int") - 1)).alias("record"))
        .select(number(1, 8).alias("slot"), number(9, 4).cast("int").alias("n_tokens"), F.substring("content", at + 13, F.lit(2 * shards.length)).alias("ids"))
        .where(F.col("slot") >= from_slot)
        .select("slot", F.floor(F.col("slot") / shards.shard_records).cast("int").alias("shard"), "n_tokens",
                F.substring("ids", F.lit(1), 2 * F.col("n_tokens")).alias("tokens"))
    )
