"""Which tokens of two tokenizers cover the same stretch of a text.

Both sides are token tables with byte offsets.  An as-of join finds, for
the start of each token, the token of the other side that covers it.
Both directions together give all overlapping pairs; where the two tokens
of a pair end together, a group ends.  How often two ids end together in
the whole corpus tells which of their meetings are typical.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import cached_property, lru_cache
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from postlytics.llm.encoding import blocks

#: Only what a pre-token can hold is merged; this is the split of byte-level vocabularies.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast splitter runs out of stack on longer white space.
MUCH_SPACE = re.compile(r"\s{2000}")
#: No sentencepiece token goes on from a letter or mark into a space, so texts are cut there.
SPACE = re.compile(r" (?<=\S )(?!\Z)")
#: Bytes of text aligned at once; longer texts are aligned alone.
BLOCK_BYTES = 250_000
#: Pieces and ids that an encoder remembers before it starts afresh; together about 50 MB.
KNOWN_PIECES, KNOWN_IDS = 200_000, 2_000_000

ALIGNED = "n_a long, n_b long, groups string, links array<struct<a: int, b: int>>"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteLevelEncoder:
    """Ids by a byte-level BPE tokenizer, given as its JSON text; strings of special tokens are plain text."""

    def __init__(self, source: str):
        self.source = source
        spec, letters = json.loads(source), _byte_letters()
        vocabulary = spec["model"]["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged) or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a plain byte-level BPE whose ids follow the order of its merges")
        added = {token["content"] for token in spec["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in added}
        self.fast = Encoding("pre-tokens", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))

    @cached_property
    def exact(self) -> Tokenizer:
        """The tokenizer itself, slower and rarely needed."""
        exact = Tokenizer.from_str(self.source)
        exact.encode_special_tokens = True
        exact.no_truncation()
        exact.no_padding()
        return exact

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each text after a space, all in a row, and where each text's end.

        A space between them keeps texts apart, so they are encoded in one go.
        """
        joined = "".join(f" {text}" for text in texts)
        ids = np.array(self.exact.encode(joined, add_special_tokens=False).ids if MUCH_SPACE.search(joined)
                       else self.fast.encode_ordinary(joined), np.int32)
        sizes = np.fromiter((len(text.encode()) + 1 for text in texts), np.int64)
        return ids, np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(sizes)) + 1


class PieceEncoder:
    """Ids by a sentencepiece model, given as its bytes."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.tokens = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("\u2581", " ").encode()
                       for i, name in enumerate(names)]
        if any(b" " in token.lstrip(b" ") for token in self.tokens):
            raise ValueError("a token goes on into a space, so texts can't be cut there")
        self.lengths = np.array(list(map(len, self.tokens)), np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As above, and which texts the model changes; the model itself puts a space before each."""
        lists = self.model.encode(texts, num_threads=1)
        token = self.tokens.__getitem__
        changed = [b"".join(map(token, ids)) != f" {text}".encode() for text, ids in zip(texts, lists)]
        return (np.fromiter(chain.from_iterable(lists), np.int32), np.cumsum(np.fromiter(map(len, lists), np.int64)),
                np.array(changed, bool))


class Side(NamedTuple):
    """Tokens of several documents in a row."""

    ids: np.ndarray
    lengths: np.ndarray  # in bytes
    ends: np.ndarray  # tokens up to the end of each document


class PairEncoder:
    """Tokens of whole texts on both sides; pieces between spaces are encoded once and remembered."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.encoders = ByteLevelEncoder(byte_level), PieceEncoder(pieces)
        self._forget()

    def _forget(self) -> None:
        """Piece -> its number; by number, whether a tokenizer changes it, and on each side where its ids end."""
        self.numbers: dict[str, int] = {}
        self.changed = np.zeros(0, bool)
        self.ids = [np.zeros(0, np.int32)] * 2
        self.ends = [np.zeros(1, np.int64)] * 2

    def _learn(self, pieces: Iterable[str]) -> None:
        if len(self.numbers) > KNOWN_PIECES or max(map(len, self.ids)) > KNOWN_IDS:
            self._forget()
        new = [piece for piece in dict.fromkeys(pieces) if piece not in self.numbers]
        self.numbers.update(zip(new, count(len(self.numbers))))
        if not new:
            return
        ids, ends, changed = self.encoders[1](new)
        self.changed = np.append(self.changed, changed)
        for i, (own, until) in enumerate([self.encoders[0](new), (ids, ends)]):
            self.ends[i] = np.append(self.ends[i], self.ends[i][-1] + until)
            self.ids[i] = np.append(self.ids[i], own)

    def __call__(self, texts: list[str]) -> tuple[Side, Side]:
        """Both sides of all texts; texts that the sentencepiece model changes have no tokens."""
        cut = [SPACE.split(text) if text else [] for text in texts]
        self._learn(chain.from_iterable(cut))
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), np.int64)
        sizes = np.array(list(map(len, cut)))
        owner = np.repeat(np.arange(len(texts)), sizes)
        same = np.bincount(owner[self.changed[numbers]], minlength=len(texts)) == 0
        numbers, owner = numbers[same[owner]], owner[same[owner]]
        sides = []
        for ids, ends, encoder in zip(self.ids, self.ends, self.encoders):
            first, tokens = ends[numbers], ends[numbers + 1] - ends[numbers]
            before = np.append(0, np.cumsum(tokens))
            own = ids[np.repeat(first - before[:-1], tokens) + np.arange(before[-1])]
            sides.append(Side(own, encoder.lengths[own], before[np.searchsorted(owner, np.arange(len(texts)), side="right")]))
        return tuple(sides)


@lru_cache(maxsize=1)
def _encoder(byte_level: str, pieces: bytes) -> PairEncoder:
    """The worker's encoder; its caches serve every task."""
    return PairEncoder(byte_level, pieces)


def token_table(side: Side, name: str) -> pd.DataFrame:
    """Number and size of each token; ``at`` is the byte where it starts, counted on from text to text."""
    return pd.DataFrame({"at": np.cumsum(side.lengths) - side.lengths, name: np.arange(len(side.ids)), f"size_{name}": side.lengths})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """All pairs of tokens that share a byte: those in which b covers the start of a, and those in which a starts first.

    Each document has its own range of ``at``, which keys the join.
    """
    forth, back = (pd.merge_asof(x, y.assign(start=y["at"]), on="at") for x, y in ((a, b), (b, a)))
    # Tokens that start together find each other in both directions.
    return forth, back[back["start"] < back["at"]]


def group_ends(a: Side, b: Side) -> np.ndarray:
    """The last token of every group on both sides, in order."""
    forth, back = overlaps(token_table(a, "a"), token_table(b, "b"))
    # Where both tokens of a pair end together, so does a group.
    last = [pairs.loc[pairs["at"] + pairs[own] == pairs["start"] + pairs[other], ["a", "b"]].to_numpy()
            for pairs, own, other in ((forth, "size_a", "size_b"), (back, "size_b", "size_a"))]
    return np.sort(np.concatenate(last), axis=0, kind="stable")


def _lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), values)


def aligned(a: Side, b: Side) -> list[pa.Array]:
    """The columns that :func:`align_tokens` returns, but for the id."""
    last = group_ends(a, b)
    documents = np.searchsorted(last[:, 0], a.ends)
    members = [pc.binary_join(_lists(last[:, i] + 1, pa.array(side.ids).cast(pa.string())), ",") for i, side in enumerate((a, b))]
    groups = pc.binary_join(_lists(documents, pc.binary_join_element_wise(*members, "|")), ";")
    links = pa.StructArray.from_arrays([pa.array(side.ids[last[:, i]]) for i, side in enumerate((a, b))], names=["a", "b"])
    return [*(pa.array(np.diff(side.ends, prepend=0)) for side in (a, b)), groups, _lists(documents, links)]


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id column, n_a, n_b, groups, links): how the tokens of both sides meet in each text.

    ``byte_level`` is the JSON text of a byte-level BPE tokenizer (a),
    ``pieces`` a sentencepiece model (b).  Both encode each whole text after
    one space, without special tokens; strings of special tokens are plain
    text.  ``n_a`` and ``n_b`` count the tokens.  ``groups`` names the
    smallest groups of ids that cover the same bytes, as in
    ``a1,a2|b1;a3|b2,b3``; ``links`` holds the ids (a, b) that end each.
    Null and empty texts, and those that a tokenizer changes, have no
    tokens.  One row per row of ``docs``: repeated rows and null ids come
    out as they went in, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def align(batches):
        encode = _encoder(*shared.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()
            for start, stop in blocks(sizes, BLOCK_BYTES):
                rows = batch.slice(start, stop - start)
                columns = aligned(*encode([text or "" for text in rows.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns], names=[id_column, "n_a", "n_b", "groups", "links"])

    rows = docs.select(id_column, F.col(text_column).alias("text"))
    return rows.mapInArrow(align, f"{rows.schema[0].name} {rows.schema[0].dataType.simpleString()}, {ALIGNED}")


def link_counts(linked: DataFrame, column: str = "links") -> DataFrame:
    """(a, b, n, best): how often two ids are linked in all rows, and whether no other id is linked to b more often.

    Of two linked tokens one ends with the other, so the vocabularies bound
    the rows: a few hundred thousand for 80,000 tokens, whatever the corpus.
    """
    counts = linked.select(F.explode(column).alias("link")).groupBy("link.a", "link.b").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def rate_links(linked: DataFrame, column: str = "links", into: str = "rated") -> DataFrame:
    """``linked`` with a struct in place of the links: n_links, n_best and count_sum.

    ``n_best`` counts the links whose b is linked to no other id more often,
    ``count_sum`` adds up how often each link occurs in all rows.  Rows
    without links have zeros.  The table of counts is broadcast, so the links
    of a row never leave their task.
    """
    others = [name for name in linked.columns if name != column]
    # Numbered before the links are taken apart, so that repeated rows stay apart.
    numbered = linked.select(F.struct(F.monotonically_increasing_id().alias("number"), *others).alias("row"), column)
    rows = numbered.select("row", F.explode_outer(column).alias("link"))
    counts = F.broadcast(link_counts(linked, column))
    return rows.join(counts, (F.col("link.a") == F.col("a")) & (F.col("link.b") == F.col("b")), "left") \
        .groupBy("row").agg(F.struct(F.count("n").alias("n_links"), F.count_if("best").alias("n_best"),
                                     F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("count_sum")).alias(into)) \
        .select(*[F.col("row")[name].alias(name) for name in others], into)
