"""Near-duplicate documents by SuperMinHash, banding, exact verification and union-find.

1. Every text becomes its set of word shingles and a SuperMinHash signature.
   Texts with equal sets are one from here on, so copies cost nothing.
2. Signatures are cut into bands.  Sets that share a band's bucket are
   candidates.  A bucket never makes all its pairs: its members are
   compared with the bucket's leader, the member with the most bucket mates
   overall, which is the likeliest to link them all.
3. Members that a bucket still holds in different groups are compared by
   their rare shingles: sets above the threshold always share one of the
   rarest quarter of their shingles, which a passage that thousands of
   texts quote is not part of.  So no link is lost, and texts that share
   no more than such a passage never meet.
4. Every link is confirmed on the full shingle sets.
5. Links become groups by union-find inside every task; the trees of all
   tasks are then merged across the cluster.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.encoding import Cache
from postlytics.operators.graph import connected_components
from postlytics.session import stored

WORDS = 5
#: Texts are linked if their sets share this percentage of their union.
PERCENT = 75
#: Two sets at the threshold share no band of 4 with a chance of 1 in 190,000.
BANDS, BAND_SLOTS = 32, 4
SLOTS = BANDS * BAND_SLOTS
#: Sets at the threshold agree in 7 of 8 sketch bits; fewer than this is 4.5 standard deviations below.
SKETCH_BITS = 95
#: Shingles worked on at once.
CHUNK = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.random.default_rng(5).integers(1, 2**63, size=WORDS + SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_words = Cache(xxhash.xxh3_64_intdigest)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a whole text's word shingles.

    A-Z are lower-cased; words are runs without ASCII white space.  A text
    of fewer than ``WORDS`` words has one shingle, one without words none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(_words.__getitem__, words), dtype=np.uint64, count=len(words))
    if len(words) < WORDS:
        return _mixed((hashes * _ODD[:len(words)]).sum(keepdims=True) + np.uint64(len(words))) if words else hashes
    total = np.zeros(len(words) - WORDS + 1, dtype=np.uint64)
    for k in range(WORDS):
        total += hashes[k:len(total) + k] * _ODD[k]
    return np.unique(_mixed(total))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row of ``SLOTS`` numbers for each non-empty set.

    Every shingle visits all slots in an order of its own.  At its j-th visit
    it offers j plus a random fraction; the least offer wins the slot.  Once
    all slots of a set hold less than j + 1, later visits can't win, and
    the set is done: large sets after very few visits.
    """
    won = np.full((len(sets), SLOTS), np.uint32(2**32 - 1))
    flat = won.reshape(-1)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for visit in range(SLOTS):
        # start + visit * odd step runs through every slot once, as SLOTS is a power of two.
        slots = ((values >> np.uint64(8)) + np.uint64(visit) * (values | np.uint64(1))) & np.uint64(SLOTS - 1)
        fraction = (values ^ (values >> np.uint64(31))) * _ODD[WORDS + visit] >> np.uint64(40)
        offers = (fraction + np.uint64(visit << 24)).astype(np.uint32)
        np.minimum.at(flat, owner * SLOTS + slots.astype(np.int64), offers)
        open_sets = won.max(axis=1) >= np.uint64((visit + 1) << 24)
        if not open_sets.any():
            break
        if not open_sets.all():
            still = open_sets[owner]
            values, owner = values[still], owner[still]
    return won


def _described(docs: DataFrame) -> DataFrame:
    """(id, n_shingles, content, bands, low, high) for docs (id, text as binary)."""
    def describe(batches):
        for batch in batches:
            texts = batch.column(1)
            at = 0
            while at < len(texts):
                sets, size, start = [], 0, at
                while at < len(texts) and size < CHUNK:
                    sets.append(shingle_set(texts[at].as_py() or b""))
                    size += len(sets[-1]) + SLOTS
                    at += 1
                filled = [i for i, s in enumerate(sets) if len(s)]
                bands, sketch = [None] * len(sets), np.zeros((len(sets), 2), dtype=np.int64)
                if filled:
                    won = signatures([sets[i] for i in filled]).astype(np.uint64)
                    grouped = (won.reshape(-1, BANDS, BAND_SLOTS) * _ODD[:BAND_SLOTS]).sum(axis=2)
                    keys = _mixed(_mixed(grouped) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                    for i, row in zip(filled, keys.tolist()):
                        bands[i] = row
                    # Low bits of the offers are random, and equal where the winners are.
                    sketch[filled] = np.packbits((won & np.uint64(1)).astype(bool), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, at - start), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                              pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(sketch[:, 0]), pa.array(sketch[:, 1])],
                    names=["id", "n_shingles", "content", "bands", "low", "high"])

    return docs.mapInArrow(describe, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, content binary, "
                                     "bands array<long>, low long, high long")


def _shingles(docs: DataFrame) -> DataFrame:
    def sets(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingle_set(t or b"").view(np.int64) for t in batch.column(1).to_pylist()],
                                           pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(sets, f"id {docs.schema['id'].dataType.simpleString()}, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those (a, b) whose full shingle sets are alike enough.

    Pairs and sets both grow with the corpus, so they are merged, never broadcast.
    """
    both = pairs.select("a", "b").join(sets.withColumnsRenamed({"id": "a", "shingles": "of_a"}).hint("merge"), "a") \
        .join(sets.withColumnsRenamed({"id": "b", "shingles": "of_b"}).hint("merge"), "b").select("a", "b", "of_a", "of_b")

    def confirm(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = left.values.to_numpy(), right.values.to_numpy()
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    kind = pairs.schema["a"].dataType.simpleString()
    return both.mapInArrow(confirm, f"a {kind}, b {kind}")


def _alike() -> Column:
    """Whether two described sets can reach the threshold: by size, then by sketch."""
    small, large = F.least("a_n", "b_n"), F.greatest("a_n", "b_n")
    same = 2 * 64 - F.bit_count(F.col("a_low").bitwiseXOR(F.col("b_low"))) \
        - F.bit_count(F.col("a_high").bitwiseXOR(F.col("b_high")))
    return (100 * small >= PERCENT * large) & (same >= SKETCH_BITS)


def _sharing_rare(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups that may reach the threshold, for sets (id, component, shingles).

    Shingles are ranked from common to rare.  Those up to a shared one bound
    what two sets can share if no rarer one is shared, so the rarest one that
    they share passes the test below whenever the sets are alike enough.
    """
    size = F.size("shingles").cast("long").alias("n")
    shingles = sets.select("id", "component", size, F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).filter(F.col("texts") > 1)
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("texts"), "shingle"))
    rare = stored(shingles.join(common, "shingle").withColumn("rank", rank).filter(100 * F.col("rank") >= PERCENT * F.col("n"))
                  .select("shingle", "id", "component", "n", "rank"), "rare")
    small, large = (rare.select("shingle", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "component", "n", "rank")])
                    for side in ("a", "b"))
    # The smaller set of a pair must share more of itself.
    small = small.filter((100 + PERCENT) * F.col("a_rank") >= 2 * PERCENT * F.col("a_n"))
    return small.join(large, "shingle").filter(
        (F.struct("a_n", "a_id") < F.struct("b_n", "b_id")) & (F.col("a_component") != F.col("b_component"))
        & ((100 + PERCENT) * F.least("a_rank", "b_rank") >= PERCENT * (F.col("a_n") + F.col("b_n")))) \
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct()


def _trees(links: DataFrame) -> DataFrame:
    """Links (a, b) that join the same ids as ``links`` do, fewer of them: every id of a task and its smallest one.

    A task starts afresh after ``CHUNK`` ids, so its memory doesn't grow with the links.
    """
    kind = links.schema["a"].dataType

    def unite(batches):
        parent: dict = {}

        def root(node):
            while parent[node] != node:
                parent[node] = node = parent[parent[node]]
            return node

        def trees():
            below = [node for node in parent if parent[node] != node]
            return pa.RecordBatch.from_arrays([pa.array(below, arrow), pa.array(map(root, below), arrow)], names=["a", "b"])

        for batch in batches:
            arrow = batch.column(0).type
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = root(parent.setdefault(a, a)), root(parent.setdefault(b, b))
                parent[max(a, b)] = min(a, b)
            if len(parent) > CHUNK:
                yield trees()
                parent.clear()
        if parent:
            yield trees()

    return links.select("a", "b").mapInArrow(unite, f"a {kind.simpleString()}, b {kind.simpleString()}")


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, component): every id of ``links`` (a, b) with the smallest id that links lead to."""
    return connected_components(_trees(links), "a", "b")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id column, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked if their shingle sets share ``PERCENT`` of
    their union; component_id is the smallest id that can be reached by
    links, the own one included, and ``kept`` marks the document that has
    it.  Texts without words are linked with nothing.  Rows that share an
    id are versions of one document and so belong together.  Rows with a
    null id join a group, but give it no id: alone, they are kept and
    their component is null.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    rows = stored(_described(texts), "shingled")

    # One row for each distinct set, known by its smallest id.
    salt = F.pmod(F.xxhash64("id"), F.lit(64)).cast("int")
    groups = rows.filter(F.col("content").isNotNull()).groupBy("content").agg(
        F.min("id").alias("set_id"), F.count(F.lit(1)).alias("n"), F.bit_or(F.expr(
            "shiftleft(1L, cast(pmod(xxhash64(id), 64) as int))")).alias("salts"))
    groups = stored(groups, "sets")
    distinct = rows.join(groups.select("content", F.col("set_id").alias("id")), ["content", "id"], "left_semi") \
        .select("id", "n_shingles", "low", "high", "bands")
    distinct = stored(distinct, "distinct")
    about = distinct.select("id", F.struct(F.col("n_shingles").alias("n"), "low", "high").alias("about"))

    def described(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(about.select(F.col("id").alias(side), *[
                F.col(f"about.{part}").alias(f"{side}_{part}") for part in ("n", "low", "high")]), side)
        return pairs

    # Buckets with company, and each member against its bucket's leader.
    members = distinct.select("id", F.explode("bands").alias("bucket"))
    company = stored(members.join(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > 1),
                                  "bucket"), "company")
    mates = company.groupBy("id").agg(F.sum("size").alias("mates"))
    leaders = company.join(mates, "id").groupBy("bucket").agg(F.min(F.struct(-F.col("mates"), "id")).alias("first")) \
        .select("bucket", F.col("first.id").alias("leader"))
    led = stored(company.join(leaders, "bucket").filter(F.col("id") != F.col("leader")).select("bucket", "id", "leader"), "led")
    first = led.select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    first = stored(described(first).filter(_alike()).select("a", "b", (
        F.bit_count(F.col("a_low").bitwiseXOR(F.col("b_low")))
        + F.bit_count(F.col("a_high").bitwiseXOR(F.col("b_high")))).alias("apart")), "candidates")
    best = first.groupBy("a").agg(F.min(F.struct("apart", "b")).alias("best")).select("a", "best.b")

    sets = stored(_shingles(texts.join(mates.select("id").hint("merge"), "id", "left_semi")), "full")
    edges = stored(_confirmed(best, sets), "links")
    component = stored(linked_groups(edges), "components")

    def across(pairs: DataFrame, component: DataFrame) -> DataFrame:
        """Pairs whose ends are still in different groups."""
        for side in ("a", "b"):
            pairs = pairs.join(component.select(F.col("node").alias(side), F.col("component").alias(f"{side}_in")), side, "left")
        return pairs.filter(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select("a", "b")

    more = stored(_confirmed(across(first, component).join(best, ["a", "b"], "left_anti"), sets), "links")
    edges = edges.union(more)
    component = stored(linked_groups(edges), "components")

    # Buckets that still hold several groups, besides the leader that all have been compared with.
    grouped = led.join(component.select(F.col("node").alias("id"), "component"), "id", "left") \
        .select("bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter(F.col("low") != F.col("high")).select("bucket")
    rest = stored(grouped.join(mixed, "bucket").select("id", "component").distinct(), "rest")
    last = stored(_sharing_rare(sets.join(rest, "id")), "candidates")
    edges = edges.union(stored(_confirmed(last, sets), "links"))
    component = linked_groups(edges)

    # Back to all rows; a hot set's row is repeated for each salt that its copies are dealt into.
    moved = groups.join(component.select(F.col("node").alias("set_id"), "component"), "set_id", "left") \
        .filter((F.col("n") > 1) | F.col("component").isNotNull()) \
        .select("content", F.coalesce("component", "set_id").alias("component_id"), F.explode(F.filter(
            F.sequence(F.lit(0), F.lit(63)), lambda bit: F.call_function("getbit", F.col("salts"), bit) == 1)).alias("salt"))
    return rows.select("id", "n_shingles", "content", salt.alias("salt")).join(moved, ["content", "salt"], "left") \
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").cast(kind).alias("component_id")) \
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
