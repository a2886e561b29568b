"""Quality rules whose cutoffs keep a promise: they reject few good documents.

Each rule has a measure and a level that ordinary prose hardly exceeds.  A
text's badness is its worst measure in multiples of that level, and texts
are rejected whose badness lies above a cutoff.  As one cutoff serves all
rules, a few hundred labels prove it.  Which cutoff is safe is decided by
documents that people labelled good.  An exact
binomial bound turns "k of n good documents would be rejected" into "at
most a share of ``risk`` of all good documents would be, with confidence".
Every stratum (a language, say) has a cutoff of its own.  The confidence is
divided among all strata, so it holds for all of them together.
"""

from __future__ import annotations

from itertools import pairwise
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of a stratum's good documents that the rules may reject, and the chance that it is exceeded.
RISK = 0.02
CHANCE = 0.05
FEATURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
#: Rule -> its measure, from 0 to 1, higher for worse texts, and the level that ordinary prose hardly exceeds.
RULES = {
    "symbols": ("n_symbols / (word_chars + 1)", 0.02),
    "capitals": ("n_capitals / (word_chars + 1)", 0.2),
    "repeated_lines": ("n_dup_lines / (n_lines + 1)", 0.3),
    "repeated_words": ("n_repeat_words / (n_words + 1)", 0.2),
}
#: Cutoffs tried for the badness, from lenient (no text exceeds the first) to strict.
CUTOFFS = tuple(round(50 * 0.85**i, 4) for i in range(40))

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))


def text_features(text: bytes) -> tuple[int, ...]:
    """The numbers of ``FEATURES`` for a whole UTF-8 text; words are runs without ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words)
    return (len(words), len(joined.translate(None, _CONTINUATION)), len(joined) - len(joined.translate(None, _SYMBOLS)),
            len(joined) - len(joined.translate(None, _CAPITALS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), dtype=np.int64, count=len(words))
    # Pairs are numbered anew before the third word joins, so no product can overflow.
    _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[windows] > 1
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k:len(twice) + k] |= twice
    return int(covered.sum())


def add_features(docs: DataFrame, text_column: str = "text", into: str = "features") -> DataFrame:
    """``docs`` with a struct of ``FEATURES`` for each whole text; a null text has zeros."""
    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in FEATURES)}>")
    def features(texts: pa.Array) -> pa.Array:
        rows = np.array([text_features(text or b"") for text in texts.to_pylist()], dtype=np.int64)
        return pa.StructArray.from_arrays(list(map(pa.array, rows.reshape(-1, len(FEATURES)).T.copy())), names=FEATURES)

    # Marked so that Spark computes the struct once, however many of its fields are used.
    return docs.withColumn(into, features.asNondeterministic()(F.col(text_column).cast("binary")))


def is_safe(rejected: int, good: int, risk: float, chance: float) -> bool:
    """Whether k of n rejections prove a rate of at most ``risk``: P(Binomial(n, risk) <= k) <= chance."""
    if rejected >= risk * good:
        return False
    term = exp(lgamma(good + 1) - lgamma(rejected + 1) - lgamma(good - rejected + 1)
               + rejected * log(risk) + (good - rejected) * log1p(-risk))
    total = term
    for k in range(rejected, 0, -1):  # terms shrink towards 0
        term *= k * (1 - risk) / ((good - k + 1) * risk)
        total += term
        if term <= 1e-12 * total:
            break
    return total <= chance


def badness(features: str) -> Column:
    """The worst measure of a text, in multiples of its rule's level."""
    expression = f"greatest({', '.join(f'{measure} / {level}D' for measure, level in RULES.values())})"
    for name in sorted(FEATURES, key=len, reverse=True):
        expression = expression.replace(name, f"`{features}`.{name}")
    return F.expr(expression)


def safe_cutoffs(good_docs: DataFrame, features: str, stratum: str, risk: float = RISK,
                 chance: float = CHANCE) -> list[tuple]:
    """(stratum, cutoff) from documents labelled good; a null cutoff never rejects.

    Only counts per stratum reach the driver.  Cutoffs are tried from
    lenient to strict up to the first that isn't proven safe, which needs
    no further correction.  Strata with too few good documents to prove
    anything have no row, and so number at most the labels over that count.
    """
    enough = int(log(1 / chance) / risk)
    counts = [F.count_if(F.col("badness") > cutoff).alias(f"over_{i}") for i, cutoff in enumerate(CUTOFFS)]
    rows = good_docs.select(F.col(stratum).alias("stratum"), badness(features).alias("badness")).groupBy("stratum") \
        .agg(F.count(F.lit(1)).alias("good"), *counts).filter(F.col("good") >= enough).collect()
    found = []
    for row in rows:
        last = None
        for i, cutoff in enumerate(CUTOFFS):
            if not is_safe(row[f"over_{i}"], row.good, risk, chance / len(rows)):
                break
            last = cutoff
        found.append((row.stratum, last))
    return found


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", stratum_column: str = "lang", label_column: str = "quality",
          into: str = "rules") -> DataFrame:
    """``docs`` with a struct column: the features, and ``kept``.

    ``labels`` (id, 0/1) name the good documents among ``docs`` that the
    cutoffs are tested on.  Documents of a stratum without a proven
    cutoff (too few labels; an unknown language) are kept.  Null texts
    have zeros for all features.  Other columns and repeated rows stay.
    """
    measured = add_features(docs.select(F.col(id_column).alias("id"), F.col(stratum_column).alias("stratum"),
                                        F.col(text_column).alias("text")), "text", "features").drop("text")
    good = labels.filter(F.col(label_column) == 1).select(F.col(id_column).alias("id")).distinct()
    cutoffs = safe_cutoffs(measured.join(good, "id", "left_semi"), "features", "stratum")
    out = add_features(docs, text_column, into)
    over = F.lit(False)
    for stratum, limit in cutoffs:
        if limit is not None:
            over = over | (F.col(stratum_column).eqNullSafe(F.lit(stratum)) & (badness(into) > limit))
    return out.withColumn(into, F.col(into).withField("kept", ~over))
