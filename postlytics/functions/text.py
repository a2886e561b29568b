"""Text rules shared by the counting, filtering and sentiment jobs.

All of them are built-in Spark expressions, so they run inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, carriage return
# and form feed.  No-break and ideographic spaces deliberately do not split.
WORD_SEPARATORS = r"[ \t\n\r\f]+"
# The vertical tab is deleted from words rather than splitting them.
VERTICAL_TAB = "\u000b"
# Term tokens: runs of anything that is not a Unicode letter, digit or "_".
TOKEN_SEPARATORS = r"[^\p{L}\p{N}_]+"


def lower_text(col: Column) -> Column:
    """Locale-independent full Unicode lowercasing (İ becomes i + U+0307)."""
    return F.lower(col)


def raw_word_pieces(text: Column) -> Column:
    """The text cut at whitespace runs, before cleaning (an array)."""
    return F.split(text, WORD_SEPARATORS)


def clean_word(piece: Column) -> Column:
    """A piece with vertical tabs removed, lowercased."""
    return lower_text(F.regexp_replace(piece, VERTICAL_TAB, ""))


def is_counted_word(word: Column) -> Column:
    """Kept words: non-empty, not a mention (@) and not a hashtag (#)."""
    first = F.substring(word, 1, 1)
    return (F.length(word) > 0) & (first != "@") & (first != "#")


def words_of(text: Column) -> Column:
    """All counted words of a text, repeats included (an array).

    Punctuation, links and stop words stay, so 'hello,' differs from
    'hello'.  Prefer :func:`explode_words` in large jobs: exploding first
    keeps the per-word cleaning inside generated code.
    """
    cleaned = F.transform(raw_word_pieces(text), clean_word)
    return F.filter(cleaned, is_counted_word)


def explode_words(df, text_col: str = "text", out: str = "word", keep=()):
    """One row per counted word occurrence of ``text_col``.

    ``keep`` names the columns carried along with each word.
    """
    pieces = df.select(*keep, F.explode(raw_word_pieces(F.col(text_col))).alias("_piece"))
    words = pieces.select(*keep, clean_word(F.col("_piece")).alias(out))
    return words.filter(is_counted_word(F.col(out)))


def tokens_of(text: Column) -> Column:
    """Term tokens: lowercased, split at non-word characters, no empties."""
    parts = F.split(lower_text(text), TOKEN_SEPARATORS)
    return F.filter(parts, lambda t: F.length(t) > 0)


def lowered_hashtags(hashtags: Column) -> Column:
    """Non-empty tags of a post, lowercased after the case-sensitive dedup.

    'AI', 'ai' and 'AI' in one post give 'ai' twice.
    """
    return F.transform(F.filter(hashtags, lambda h: F.length(h) > 0), lower_text)


def hashtag_set(hashtags: Column) -> Column:
    """The distinct lowercased non-empty tags of a post."""
    return F.array_distinct(lowered_hashtags(hashtags))
