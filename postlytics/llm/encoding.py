"""Exact token ids of whole texts, through caches that live as long as a Python worker.

For tokenizers that drop white space, a text's ids are the ids of its
white-space-delimited words, one after the other.  Words repeat far more
often than texts, so each worker remembers their ids.  A new word is
normalized and split by the tokenizer itself, and only pre-tokens not
seen before are merged.  Many texts at once are encoded by their
different words, which Arrow finds faster than a cache does.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Entries a worker's cache holds before it starts afresh; about 200 bytes each.
CACHE_ENTRIES = 500_000
#: Longer words are seldom seen twice, so they are not kept.
LONGEST_KEPT = 64
#: Letters of most European languages (all of Latin-1 and Latin Extended-A whose lower case is one letter).
LETTERS = "".join(c for c in map(chr, range(0x41, 0x180)) if c.isalpha() and c not in "\xaa\xb5\xba" and len(c.lower()) == 1)
#: ASCII marks but the apostrophe, which tokenizers may treat on its own.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
COMMON = re.compile(f"(?P<run>[{LETTERS}]+)(?P<marks>[{re.escape(MARKS)}]*)")
#: Bytes of text whose words are looked up together.
BLOCK_BYTES = 8_000_000


class Cache(dict):
    """A dict that computes what it lacks and never outgrows ``CACHE_ENTRIES``."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= LONGEST_KEPT:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _looked_up(words: pa.Array, ids: Callable[[str | bytes], bytes]) -> pa.Array:
    """``ids`` of every word, called once for each different one; null stays null."""
    coded = words.dictionary_encode()
    found = pa.array(map(ids, coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
    return found.take(coded.indices)


class TextEncoder:
    """``encoder(text)``: the ids of a UTF-8 text, packed by :func:`packed`.

    Equal to ``Tokenizer.encode(text, add_special_tokens=False).ids``
    without truncation or padding; strings of special tokens inside a
    text become those tokens, as there.  ``merge`` maps one pre-token to
    its ids; by default the tokenizer's own model does.
    """

    def __init__(self, source: str, merge: Callable[[str], list[int]] | None = None):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._whole("a b\n\tc") != [i for word in "abc" for i in self._whole(word)]:
            raise ValueError("the tokenizer keeps white space, so its words can't be encoded one by one")
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(map(re.escape, added)) or b"(?!)")
        model = self.tokenizer.model
        merge = merge or (lambda piece: [t.id for t in model.tokenize(piece)])
        self.pieces = Cache(lambda piece: packed(merge(piece)))
        #: No added token may hide in a run of letters or in the marks after it.
        hidden = any(COMMON.fullmatch(before + t.decode()) for t in added for before in ("", "a"))
        self.letters = None if hidden else self._letter_table()
        self.words = Cache(self._word)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _split(self, word: str) -> list[str]:
        """The word's pre-tokens."""
        if self.tokenizer.normalizer:
            word = self.tokenizer.normalizer.normalize_str(word)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]

    def _letter_table(self) -> dict[int, str] | None:
        """What each of ``LETTERS`` becomes in a pre-token.

        None unless runs of letters are one pre-token, made letter by
        letter, and marks after them another.
        """
        table = {ord(letter): "".join(self._split(letter)) for letter in LETTERS}
        probes = [LETTERS, LETTERS[::-1]]
        regular = all(self._split(run + marks) == [run.translate(table), marks]
                      for run in probes for marks in (*MARKS, MARKS, MARKS[::-1]))
        return table if regular else None

    def _plain(self, word: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self._split(word.decode(errors="replace"))))

    def _word(self, word: bytes) -> bytes:
        if self.letters and (common := COMMON.fullmatch(word.decode(errors="replace"))):
            run, marks = common.groups()
            ids = self.pieces[run.translate(self.letters)]
            return ids + self.pieces[marks] if marks else ids
        ids, at = b"", 0
        for found in self.added.finditer(word):
            ids += self._plain(word[at:found.start()])
            ids += packed([self.tokenizer.token_to_id(found[0].decode())])
            at = found.end()
        return ids + self._plain(word[at:])

    def __call__(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of different words; those of letters and marks are taken apart all at once."""
        if not self.letters:
            return _looked_up(words.view(pa.binary()), self._word)
        common = pc.extract_regex(words, f"^{COMMON.pattern}$")
        runs = _looked_up(pc.struct_field(common, "run"), lambda run: self.pieces[run.translate(self.letters)])
        marks = _looked_up(pc.struct_field(common, "marks"), lambda marks: self.pieces[marks] if marks else b"")
        ids, other = pc.binary_join_element_wise(runs, marks, pa.scalar(b"", pa.large_binary())), runs.is_null()
        return pc.replace_with_mask(ids, other, _looked_up(words.filter(other).view(pa.binary()), self._word))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The packed ids of each text of a binary array; null counts as empty.

        Takes a block of texts at a time and looks up each of its different words once.
        """
        texts = pc.fill_null(texts.cast(pa.binary()), b"")
        for start, stop in blocks(pc.binary_length(texts).to_pylist(), BLOCK_BYTES):
            words = pc.ascii_split_whitespace(texts.slice(start, stop - start).view(pa.string()))
            coded = words.flatten().dictionary_encode()
            ids = self._word_ids(coded.dictionary).take(coded.indices)
            # The ids of all words lie one after the other, so a text's are those from its first word to its last.
            ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)[words.offsets.to_numpy()]
            content = memoryview(ids.buffers()[2] or b"")
            yield from (bytes(content[a:b]) for a, b in pairwise(ends.tolist()))


@lru_cache(maxsize=2)
def text_encoder(source: str) -> TextEncoder:
    """The worker's encoder for a tokenizer's JSON text; its caches serve every task."""
    return TextEncoder(source)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, to be sent to the executors as a broadcast."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def blocks(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """(start, stop) of consecutive items that together stay within ``limit``; a larger item is alone."""
    start = total = stop = 0
    for stop, size in enumerate(sizes):
        if stop > start and total + size > limit:
            yield start, stop
            start, total = stop, 0
        total += size
        stop += 1
    if stop > start:
        yield start, stop
