"""BPE encoding by forced boundaries, and decoding.

A byte pair that occurs inside no token of the vocabulary can never be
joined by a merge.  Between two such bytes a cut is certain, so a
pre-token falls into fragments that are merged independently and whose
ids are then strung together.  Fragments are short and repeat often,
which makes them good cache keys.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.models import BPE

from postlytics.llm.encoding import Cache, TextEncoder

#: Rows turned into one Arrow batch of ids and decoded texts.
ROWS_A_BATCH = 500


class FragmentCodec:
    """Encodes texts to ids and ids back to text for one BPE tokenizer (its JSON text)."""

    def __init__(self, source: str):
        spec = json.loads(source)["model"]
        suffix = spec.get("end_of_word_suffix") or ""
        if spec["type"] != "BPE" or spec.get("continuing_subword_prefix") or spec.get("ignore_merges"):
            raise ValueError("forced boundaries need a plain BPE model")
        self.joined = {pair for token in spec["vocab"] for pair in pairwise(token.removesuffix(suffix))}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["merges"]]
        #: Within a pre-token nothing ends a word, so fragments before the last are merged without the suffix.
        inner = BPE(vocab=spec["vocab"], merges=merges)
        self.inner = Cache(lambda fragment: [t.id for t in inner.tokenize(fragment)])
        self.encoder = TextEncoder(source, merge=self._merge)
        last = self.encoder.tokenizer.model
        self.last = Cache(lambda fragment: [t.id for t in last.tokenize(fragment)])
        size = max(self.encoder.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.tokens = [self.encoder.tokenizer.id_to_token(i) for i in range(size)]

    def fragments(self, piece: str) -> list[str]:
        """Cut between every two bytes that no token holds side by side."""
        cuts = [i for i, pair in enumerate(pairwise(piece), 1) if pair not in self.joined]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]

    def _merge(self, piece: str) -> list[int]:
        *inner, last = self.fragments(piece)
        return [i for fragment in inner for i in self.inner[fragment]] + self.last[last]

    def encode(self, text: bytes) -> np.ndarray:
        return np.frombuffer(self.encoder(text), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """As ``Tokenizer.decode(ids, skip_special_tokens=False)``."""
        tokens = list(map(self.tokens.__getitem__, ids.tolist()))
        decoder = self.encoder.tokenizer.decoder
        return decoder.decode(tokens) if decoder else " ".join(tokens)


@lru_cache(maxsize=2)
def codec(source: str) -> FragmentCodec:
    """The worker's codec for a tokenizer's JSON text."""
    return FragmentCodec(source)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """(id column, ids array<int>, decoded string): one row per row of ``docs``.

    ``tokenizer`` is the tokenizer's JSON text.  The whole text is encoded
    without added special tokens; null counts as empty, and an empty text
    gives no ids and an empty string.  Rows pass independently: repeated
    rows and null ids come out as they went in, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def convert(batches):
        own = codec(shared.value)
        for whole in batches:
            for at in range(0, len(whole), ROWS_A_BATCH):
                batch = whole.slice(at, ROWS_A_BATCH)
                ids = [own.encode(text or b"") for text in batch.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                values = pa.array(np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values),
                     pa.array(map(own.decode, ids), pa.string())], names=[id_column, "ids", "decoded"])

    rows = docs.select(id_column, F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(convert, f"{rows.schema[0].name} {rows.schema[0].dataType.simpleString()}, "
                                    "ids array<int>, decoded string")
