"""Token files that answer questions without being unpacked.

Documents are tokenized in id order and cut into shards.  A shard is a
wavelet matrix: one plane of bits for each binary digit of the ids, every
plane sorted stably by the digit before it, with counts of set bits at
regular steps.  From these alone one can read any token, count a token in
any range and find its occurrences.  Shards are rows of compressed Parquet
files, one shard a file, so they lie wherever Spark can write.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.encoding import packed, text_encoder

#: A shard is closed once it holds so many tokens (about 2 bytes each in the file).
SHARD_TOKENS = 4_000_000
#: Bytes of a plane between two stored counts.
STEP = 64


class WaveletMatrix:
    """Rank and select over token ids; ``planes`` and ``ranks`` are what a file holds."""

    def __init__(self, size: int, width: int, planes: bytes, ranks: bytes):
        self.size, self.width = size, width
        self.planes = np.frombuffer(planes, dtype=np.uint8).reshape(width, -1)
        self.ranks = np.frombuffer(ranks, dtype="<u4").reshape(width, -1)
        self.zeros = size - self.ranks[:, -1].astype(np.int64)

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        length = -(-(len(ids) // 8 + 1) // STEP) * STEP
        planes = np.zeros((width, length), dtype=np.uint8)
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        for plane, digit in enumerate(reversed(range(width))):
            ones = (ids & ids.dtype.type(1 << digit)) != 0
            bits = np.packbits(ones)
            planes[plane, :len(bits)] = bits
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])  # much faster than ids[ones]
        steps = np.bitwise_count(planes).reshape(width, -1, STEP).sum(axis=2, dtype=np.uint32)
        ranks = np.concatenate([np.zeros((width, 1), dtype="<u4"), np.cumsum(steps, axis=1, dtype="<u4")], axis=1)
        return cls(len(ids), width, planes.tobytes(), ranks.tobytes())

    def _ones(self, plane: int, end: int) -> int:
        """Set bits of a plane before position ``end``."""
        step, byte = end // 8 // STEP, end // 8
        full = np.bitwise_count(self.planes[plane, step * STEP:byte]).sum()
        rest = (int(self.planes[plane, byte]) >> (8 - end % 8)).bit_count() if end % 8 else 0
        return int(self.ranks[plane, step]) + int(full) + rest

    def __getitem__(self, at: int) -> int:
        """The token at a position."""
        token = 0
        for plane in range(self.width):
            one = int(self.planes[plane, at // 8]) >> (7 - at % 8) & 1
            before = self._ones(plane, at)
            at = int(self.zeros[plane]) + before if one else at - before
            token = token << 1 | one
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for plane in range(self.width):
            a, b = self._ones(plane, start), self._ones(plane, end)
            if token >> (self.width - 1 - plane) & 1:
                start, end = int(self.zeros[plane]) + a, int(self.zeros[plane]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token from ``start`` up to ``end``."""
        a, b = self._range(token, start, self.size if end is None else end)
        return b - a if not token >> self.width else 0

    def _select(self, plane: int, bit: int, nth: int) -> int:
        """Position of the nth (from 0) bit of that kind in a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            seen = self._ones(plane, middle + 1)
            if (seen if bit else middle + 1 - seen) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def find(self, token: int, nth: int) -> int:
        """Position of a token's nth occurrence, from 0."""
        if not 0 <= nth < self.count(token):
            raise IndexError(f"token {token} has no occurrence {nth}")
        at = self._range(token, 0, self.size)[0] + nth
        for plane in reversed(range(self.width)):
            bit = token >> (self.width - 1 - plane) & 1
            at = self._select(plane, bit, at - int(self.zeros[plane]) if bit else at)
        return at

    def tokens(self) -> np.ndarray:
        """All ids in order, undoing one plane's sort after the other."""
        ids = np.zeros(self.size, dtype=np.uint16 if self.width <= 16 else np.uint32)
        for digit, plane in enumerate(reversed(range(self.width))):
            ones = np.unpackbits(self.planes[plane], count=self.size).view(bool)
            above, zeros = np.empty_like(ids), int(self.zeros[plane])
            above[np.flatnonzero(~ones)] = ids[:zeros]
            above[np.flatnonzero(ones)] = ids[zeros:] | ids.dtype.type(1 << digit)
            ids = above
        return ids.astype(np.uint32)


def write_shards(docs: DataFrame, path: str, tokenizer: str, vocabulary: int, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write all documents in ascending id order as shards under ``path``, which must not exist.

    Each document is the ids of its whole text (null counts as empty)
    followed by ``end_id``.  ``vocabulary`` is the number of ids and sets
    how many planes a shard has.  Repeated ids keep all their rows, in the
    order of their texts; null ids come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    width = max(1, (vocabulary - 1).bit_length())

    def build(batches):
        encoder, end = text_encoder(shared.value), packed([end_id])
        partition, shard = TaskContext.get().partitionId(), 0

        def closed(doc_ids, parts):
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), dtype="<u4"), width)
            row = {"partition": partition, "shard": shard, "doc_ids": doc_ids, "lengths": [len(p) // 4 for p in parts],
                   "n_tokens": matrix.size, "width": width, "planes": matrix.planes.tobytes(),
                   "ranks": matrix.ranks.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("partition", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(id_type)),
                 ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("width", pa.int32()),
                 ("planes", pa.binary()), ("ranks", pa.binary())]))

        doc_ids, parts, size = [], [], 0
        for batch in batches:
            id_type = batch.schema[0].type
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(parts[-1])
                if size >= 4 * SHARD_TOKENS:
                    yield closed(doc_ids, parts)
                    doc_ids, parts, size, shard = [], [], 0, shard + 1
        if parts:
            yield closed(doc_ids, parts)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(
        build, f"partition int, shard int, doc_ids array<{kind}>, lengths array<long>, n_tokens long, width int, "
               "planes binary, ranks binary") \
        .write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)


def read_documents(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """(partition, shard, id column, start in the shard, n_tokens, token_ids): every document in the files.

    ``token_ids`` are little-endian unsigned 32-bit integers with the end id.
    """
    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(row["n_tokens"], row["width"], row["planes"], row["ranks"])
                ends = np.cumsum(row["lengths"])
                content = matrix.tokens().astype("<u4").tobytes()
                ids = [content[4 * (end - n):4 * end] for end, n in zip(ends, row["lengths"])]
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["partition"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                     pa.array(ends - row["lengths"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                     pa.array(ids, pa.binary())],
                    names=["partition", "shard", id_column, "start", "n_tokens", "token_ids"])

    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    return shards.mapInArrow(unpack, f"partition int, shard int, {id_column} {kind}, start long, n_tokens long, "
                                     "token_ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """(partition, shard, before): tokens in all shards before each; reads one number a shard."""
    earlier = Window.orderBy("partition", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(path).select("partition", "shard", F.coalesce(
        F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(partition, shard, n, first, last): where a token occurs, in positions of the shard."""
    def look(batches):
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(row["n_tokens"], row["width"], row["planes"], row["ranks"])
                if n := matrix.count(token):
                    found = [row["partition"], row["shard"], n, matrix.find(token, 0), matrix.find(token, n - 1)]
                    yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in found],
                                                     names=["partition", "shard", "n", "first", "last"])

    return spark.read.parquet(path).select("partition", "shard", "n_tokens", "width", "planes", "ranks") \
        .mapInArrow(look, "partition long, shard long, n long, first long, last long")
