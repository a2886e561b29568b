"""Passages that repeat one phrase over and over, and texts without the repeats.

A dictionary of basic factors names every factor (stretch of words) whose
length is a power of two, such that equal factors of a text share a name.
Where a factor occurs again at the same short distance twice in a row,
that distance is proposed as a period.  Each proposal is extended to both
sides as far as the period holds, and equal ones are merged.  A text of n
words takes O(n log n) steps, however it repeats itself.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.encoding import blocks

#: A run has at least so many words and repeats its phrase at least so often.
SHORTEST = 6
REPEATS = 4
#: Bytes of text searched at once; longer texts are searched alone.
BLOCK_BYTES = 2_000_000


def basic_factors(words: np.ndarray):
    """Yield (names, next) for factor lengths 1, 2, 4, ... while any factor repeats.

    names[i] is the number of the factor that starts at i, 0 if it occurs
    only once; next[i] is where it occurs next, or i if nowhere.
    """
    size, length = len(words), 1
    at, keys = np.arange(size), words.astype(np.int64)
    while len(at):
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        same = keys[1:] == keys[:-1]
        again = np.append(same, False) | np.insert(same, 0, False)
        names, following = np.zeros(size, np.int32), np.arange(size, dtype=np.int32)
        names[at[again]] = np.cumsum(np.insert(~same, 0, True))[again]
        following[at[:-1][same]] = at[1:][same]
        yield names, following
        # A factor of twice the length can only repeat if both its halves do.
        at = np.flatnonzero(names[:max(size - length, 0)])
        at = at[names[at + length] > 0]
        keys = names[at].astype(np.int64) << 32 | names[at + length]
        length *= 2


def _common(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from two positions on, or before them if ``back``."""
    agree, size = np.zeros(len(left), np.int64), len(levels[0])
    for level in reversed(range(len(levels))):
        length, names = 1 << level, levels[level]
        a, b = (left - agree - length, right - agree - length) if back else (left + agree, right + agree)
        inside = (a >= 0) & (b + length <= size)
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        agree += length * (inside & (names[a] > 0) & (names[a] == names[b]))
    return agree


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs as rows (start, length, period), by start and then period.

    ``words`` are numbers that are equal for equal words.  A run is a
    stretch whose words all equal the ones ``period`` before, for no
    smaller period, and that no neighbour can join.
    """
    levels, starts, periods = [], [], []
    for names, following in basic_factors(words):
        levels.append(names)
        gap = following - np.arange(len(words), dtype=np.int32)
        # Three occurrences in arithmetic progression, the first of each stretch of such positions.
        steady = (gap > 0) & (gap <= 2 << len(levels) - 1) & (gap[following] == gap)
        first = steady & ~np.insert(steady[:-1] & (gap[:-1] == gap[1:]), 0, False)
        starts.append(np.flatnonzero(first))
        periods.append(gap[first].astype(np.int64))
    if not levels:
        return np.empty((0, 3), np.int64)
    start, period = np.concatenate(starts), np.concatenate(periods)
    before = _common(levels, start, start + period, back=True)
    length = before + _common(levels, start, start + period, back=False) + period
    runs = np.stack([start - before, length, period], axis=1)[length >= np.maximum(SHORTEST, REPEATS * period)]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers; no two texts share any, so that no factor spans both."""
    numbers, used = [], 0
    for words in texts:
        own = {word: number for number, word in enumerate(dict.fromkeys(words), used)}
        numbers += map(own.__getitem__, words)
        used += len(own)
    return np.array(numbers, np.int64)


def _collapse(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs of all texts, numbers of runs by text, and the texts without repeats."""
    split = [text.split() for text in texts]
    ends = np.cumsum([0, *map(len, split)])
    runs = find_runs(_numbered(split))
    owner = np.searchsorted(ends, runs[:, 0], side="right") - 1
    repeats = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats) == 0
    for number in np.unique(owner):
        split[number] = list(compress(split[number], kept[ends[number]:ends[number + 1]].tolist()))
    runs[:, 0] -= ends[owner]
    return runs, np.bincount(owner, minlength=len(texts)), [b" ".join(words) for words in split]


def collapse_runs(docs: DataFrame, text_column: str = "text", into: str = "repeats") -> DataFrame:
    """``docs`` with a struct: runs, an array of (start, length, period), and text.

    Words are what ASCII white space separates, numbered from 0.  ``text``
    holds the words joined by spaces, with only the first period of each
    run; a word that is a repeat in any run is left out.  Null and empty
    texts have no runs and an empty text.  Rows are judged one by one, so
    repeated rows come out alike.  An existing column named ``into`` is
    replaced.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, text string")
    def collapsed(texts: pa.Array) -> pa.Array:
        whole = [text or b"" for text in texts.to_pylist()]
        runs, counts, kept = [np.empty((0, 3), np.int64)], [np.zeros(1, np.int64)], []
        for start, stop in blocks(map(len, whole), BLOCK_BYTES):
            found, numbers, left = _collapse(whole[start:stop])
            runs.append(found)
            counts.append(numbers)
            kept += left
        columns = [pa.array(column) for column in np.concatenate(runs).T]
        rows = pa.StructArray.from_arrays(columns, fields=list(run))
        offsets = pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, rows), pa.array(kept, pa.string())],
                                          names=["runs", "text"])

    return docs.withColumn(into, collapsed(F.col(text_column).cast("binary")))
