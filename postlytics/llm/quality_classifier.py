"""Text quality by votes of the nearest labelled documents in a latent-semantic space.

A document is a bag of hashed byte pairs and of words repeated at once,
weighted by TF-IDF.  The singular vectors of a bounded sample of labelled
documents span the latent space.  The sample's vectors are broadcast, and
every document is compared with all of them, block by block, by exact
cosine products.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERMS = 2048
#: Terms that a word repeated at once counts for, so that it weighs as much as a typical text's byte pairs.
REPEAT_TERMS = 48
#: Labelled documents that the votes come from, at most; their vectors take 4 bytes x DIMENSIONS each.
VOTERS = 6000
DIMENSIONS = 48
NEIGHBOURS = 25
BLOCK = 256


def term_counts(text: bytes) -> np.ndarray:
    """How often each hashed term occurs in the whole text."""
    octets = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    pairs = octets[:-1] * np.uint32(256) + octets[1:]
    # Multiplicative hashing: the upper bits of the product spread well.
    terms = (pairs * np.uint32(2654435761)) >> np.uint32(21)
    counts = np.bincount(terms, minlength=TERMS).astype(np.float32)
    words = text.split()
    counts[:REPEAT_TERMS] += sum(map(eq, words, words[1:]))
    return counts


class Voters(NamedTuple):
    """What a document is judged by; a few MB, whatever the corpus."""

    idf: np.ndarray  # by term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # voters x dimensions, of length 1
    good: np.ndarray  # 1.0 or 0.0 by voter


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_voters(counts: np.ndarray, good: np.ndarray) -> Voters:
    """The latent space and vectors of labelled documents given as rows of term counts."""
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _unit(np.log1p(counts) * idf)
    # Singular vectors by subspace iteration: a few products instead of a full decomposition.
    axes = np.random.default_rng(0).standard_normal((TERMS, DIMENSIONS)).astype(np.float32)
    for _ in range(8):
        axes, _ = np.linalg.qr(weighted.T @ (weighted @ axes))
    return Voters(idf, axes, _unit(weighted @ axes), good.astype(np.float32))


def votes(counts: np.ndarray, voters: Voters) -> np.ndarray:
    """Share of good labels among each row's nearest voters, weighted by similarity."""
    own = _unit(_unit(np.log1p(counts) * voters.idf) @ voters.axes)
    cosines = own @ voters.vectors.T
    k = min(NEIGHBOURS, cosines.shape[1])
    near = np.argpartition(cosines, -k, axis=1)[:, -k:]
    # Distances tell close neighbours apart where their cosines are all near 1; the floor hides rounding.
    weight = 1 / np.sqrt(np.maximum(1e-5, 1 - np.take_along_axis(cosines, near, axis=1)))
    return (weight * voters.good[near]).sum(axis=1) / weight.sum(axis=1)


def learn_voters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "quality") -> Voters | None:
    """Fit on at most ``VOTERS`` labelled documents, spread over all ids by a hash.

    ``labels`` has an id and a 0/1 label; null labels are left out.  Only
    term counts of the sample reach the driver (8 KB a document).  None
    if no labelled document is there.
    """
    sample = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("good")).dropna() \
        .orderBy(F.xxhash64("id"), "id", "good").limit(VOTERS)

    def count(batches):
        for batch in batches:
            counts = [term_counts(text or b"").tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch.column(1)], names=["counts", "good"])

    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")) \
        .join(F.broadcast(sample), "id").select("text", "good")
    rows = found.mapInArrow(count, "counts binary, good double").toArrow()
    if not len(rows):
        return None
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), dtype=np.float32).reshape(-1, TERMS)
    return fit_voters(counts, rows.column("good").to_numpy())


def score_quality(docs: DataFrame, voters: Voters | None, text_column: str = "text",
                  into: str = "score") -> DataFrame:
    """``docs`` with a score from 0 (poor) to 1 (good) for each whole text, in column ``into``.

    Only the text counts.  Null and empty texts are scored as texts
    without terms; without voters every score is 0.5.  Rows are judged one
    by one, so repeated rows score alike.
    """
    if voters is None:
        return docs.withColumn(into, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(voters))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own, scores = Voters(*shared.value), []
        for at in range(0, len(texts), BLOCK):
            counts = [term_counts(text or b"") for text in texts.slice(at, BLOCK).to_pylist()]
            scores.append(votes(np.array(counts), own))
        return pa.array(np.concatenate(scores).astype(np.float64) if scores else [], pa.float64())

    return docs.withColumn(into, score(F.col(text_column).cast("binary")))
