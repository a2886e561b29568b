"""Exact deduplication that no huge group of copies can slow down.

Copies are combined three times, each time comparing whole texts, not
just digests: inside every task before anything is shuffled, then per
digest and salt, so that a group that holds a third of all rows is spread
over many tasks, and last over the few winners of the salts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the copies of one text are dealt into; one bit each of a long.
SALTS = 64


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                into: str = "copies") -> DataFrame:
    """``docs`` with a struct: keep_id, group_size, kept and text_sha256.

    Texts are equal when identical, null counting as empty.  Of equal
    texts the row with the largest id stays; if that id is repeated, one of
    its rows does.  A null id stays only where the group has no other.
    All rows and columns are returned; ``into`` must not be among them.
    """
    own = into
    while any(column.lower().startswith(f"{own}_".lower()) for column in docs.columns):
        own += "_"
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest, salt = F.sha2(text, 256), F.pmod(F.xxhash64(F.col(id_column)), F.lit(SALTS)).cast("int")

    # Spark combines inside each task first, then per (digest, text, salt).
    salted = docs.select(F.col(id_column).alias("id"), digest.alias("digest"), text.alias("text"), salt.alias("salt")) \
        .groupBy("digest", "text", "salt").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    groups = salted.groupBy("digest", "text").agg(
        F.max("id").alias("keep_id"), F.sum("n").alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"))
    # Only texts with copies are looked up, once for each salt that holds any.
    copied = groups.filter(F.col("group_size") > 1).select(
        F.col("digest").alias(f"{own}_digest"), F.col("keep_id").alias(f"{own}_keep"),
        F.col("group_size").alias(f"{own}_size"),
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)),
                           lambda bit: F.call_function("getbit", F.col("salts"), bit) == 1)).alias(f"{own}_salt"))

    keys = {f"{own}_digest": digest, f"{own}_salt": salt}
    found = docs.withColumns(keys).join(copied, list(keys), "left")
    first = F.row_number().over(Window.partitionBy(*keys, id_column).orderBy(F.lit(0))) == 1
    keep_id = F.when(F.col(f"{own}_size").isNull(), F.col(id_column)).otherwise(F.col(f"{own}_keep"))
    return found.select(*docs.columns, F.struct(
        keep_id.alias("keep_id"), F.coalesce(f"{own}_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col(id_column).eqNullSafe(keep_id) & first).alias("kept"),
        F.col(f"{own}_digest").alias("text_sha256")).alias(into))
