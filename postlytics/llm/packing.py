"""Best-fit packing of token sequences, shrunk first by dominance.

Pieces of equal length are interchangeable, so a packing is decided by
how many pieces there are of each length: at most ``capacity`` numbers,
however large the corpus.  Those numbers go to the driver, which

1. permanently fixes the small sets that provably belong together
   (Martello and Toth): a piece that nothing fits beside, a pair that
   fills a sequence exactly, and a piece with its largest partner where no
   two others fit beside it;
2. packs what is left by best fit, longest pieces first, a whole range of
   equal sequences at a time.

The result is a short list of placements.  Pieces find their own by
length and rank, which Spark works out without moving any text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.encoding import packed, text_encoder
from postlytics.session import stored


class _Plan:
    """Placements (length, first rank, ranks, first sequence, offset) for numbers of pieces by length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, {n: c for n, c in counts.items() if c}
        self.lengths = sorted(self.left)  # those with pieces left
        self.rank: dict[int, int] = defaultdict(int)
        self.sequences, self.placements = 0, []

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        """The next ``n`` pieces of ``length`` go to ``n`` sequences from ``sequence`` on."""
        self.placements.append((length, self.rank[length], n, sequence, offset))
        self.rank[length] += n
        self.left[length] -= n
        if not self.left[length]:
            self.lengths.remove(length)

    def fits(self, room: int, taken: int) -> list[int]:
        """Up to the two smallest lengths left beside one piece of ``taken``, and the largest within ``room``."""
        free = [n for n in self.lengths[:3] for _ in range(min(2, self.left[n] - (n == taken)))][:2]
        at = bisect_right(self.lengths, room)
        while at and self.lengths[at - 1] == taken and self.left[taken] < 2:
            at -= 1
        return [*free, self.lengths[at - 1]] if at else []

    def reduce(self) -> None:
        """Fix every set that dominates all others with its longest piece."""
        for length in reversed(list(self.lengths)):
            while self.left[length]:
                room = self.capacity - length
                found = self.fits(room, length)
                if not found:
                    n = self.left[length]
                    self.place(length, n, self.sequences, 0)
                    self.sequences += n
                    continue
                *smallest, partner = found
                if partner != room and (len(smallest) == 2 and sum(smallest) <= room):
                    break
                n = self.left[length] // 2 if partner == length else min(self.left[length], self.left[partner])
                self.place(length, n, self.sequences, 0)
                self.place(partner, n, self.sequences, length)
                self.sequences += n

    def best_fit(self) -> None:
        """Put each remaining piece where it leaves the least room, longest pieces first."""
        rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> ranges (first sequence, sequences)
        for length in reversed(list(self.lengths)):
            while n := self.left[length]:
                room = min((r for r, ranges in rooms.items() if r >= length and ranges), default=self.capacity)
                each = room // length
                if rooms[room]:
                    first, size = rooms[room].pop()
                else:
                    first, size = self.sequences, max(1, n // each)
                    self.sequences += size
                full = min(size, n // each)
                rest = min(n, each) if not full else 0  # a last sequence that the pieces don't fill
                used = full or 1
                for k in range(each if full else rest):
                    self.place(length, used, first, self.capacity - room + k * length)
                rooms[room - length * (each if full else rest)].append((first, used))
                if size > used:
                    rooms[room].append((first + used, size - used))


def plan_packing(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """(placements, number of sequences) for ``counts`` pieces of each length from 1 to ``capacity``.

    A placement (length, first rank, n, first sequence, offset) puts n
    pieces of a length into n successive sequences, each at ``offset``.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError("lengths must lie between 1 and the capacity")
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan.placements, plan.sequences


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity`` tokens.

    A document is its ids followed by ``end_id``; null counts as empty and
    so gives one piece of one token.  ``tokenizer`` is a tokenizer's JSON
    text.  Returns (id column, piece from 0, start of the piece in its
    document, length, token_ids as little-endian unsigned 32-bit integers).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches):
        encode, end, step = text_encoder(shared.value), packed([end_id]), 4 * capacity
        for batch in batches:
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                tokens = encode(text or b"") + end
                for piece, at in enumerate(range(0, len(tokens), step)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    ids.append(tokens[at:at + step])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], names=[id_column, "piece", "start", "length", "token_ids"])

    rows = docs.select(id_column, F.col(text_column).cast("binary"))
    return rows.mapInArrow(cut, f"{id_column} {rows.schema[0].dataType.simpleString()}, piece int, start long, "
                                "length long, token_ids binary")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a gapless packing into few sequences.

    ``pieces`` needs a column ``length`` (1 to ``capacity``); all its other
    columns are carried along, so keep them narrow.  Which of several
    pieces of equal length goes where is arbitrary.  An empty table gives
    an empty result.
    """
    spark = pieces.sparkSession
    # Written once: ranks are only sound over rows that never change their task.
    kept = stored(pieces.withColumn("_task", F.spark_partition_id()), "pieces")
    by_task = kept.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    placements, _ = plan_packing(counts, capacity)
    if not placements:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).limit(0)

    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("length", "_task").orderBy(F.lit(0)))
    ranked = kept.withColumn("_within", within).join(first, ["length", "_task"]) \
        .withColumn("_rank", F.col("_first") + F.col("_within") - 1)

    shared = spark.sparkContext.broadcast(np.array(sorted(placements), dtype=np.int64))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        # Placements sorted by (length, first rank): a piece's is the last that starts at or before its rank.
        table, keys = _table(shared)
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        own = table[np.searchsorted(keys, length * 2**40 + rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(own[:, 3] + rank - own[:, 1]), pa.array(own[:, 4])],
                                          names=["sequence_id", "offset"])

    return ranked.withColumn("_place", place("length", "_rank")) \
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")


def _table(shared) -> tuple[np.ndarray, np.ndarray]:
    return shared.value, shared.value[:, 0] * 2**40 + shared.value[:, 1]
