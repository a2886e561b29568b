"""The operators applied to a folder of tables, each to every row and whole text.

Every function takes (spark, data_dir), reads ``documents.parquet`` (doc_id,
text, lang), ``labels.parquet`` (doc_id, quality) or ``pages.parquet``
(page_id, url) there, and returns one row per document or page.  Tokenizer
files lie in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm import (
    alignment,
    bpe,
    exact_dedup,
    license_scan,
    line_dedup,
    near_dedup,
    packing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    token_shards,
    url_filter,
)
from postlytics.llm.encoding import read_tokenizer
from postlytics.session import checkpoint_root, scratch_path, stored

TOKENIZER = "word_bpe_49k.json"
VOCABULARY = 49_408
#: The two tokenizers whose tokens are aligned.
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: Tokens that a training sequence holds.
SEQUENCE = 2048
#: Documents with a lower quality score are rejected.
GOOD_SCORE = 0.3

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def too_poor(features: str) -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    words, repeated = F.col(f"{features}.n_words"), F.col(f"{features}.n_repeat_words")
    return (words < 50) | (100 * repeated > 50 * words)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and whether the quality rules keep a document."""
    judged = quality_rules.judge(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"rules.{name}" for name in names], too_poor("rules").alias("base_failed"),
                         (~too_poor("rules") & F.col("rules.kept")).alias("kept"))


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(_read(spark, data_dir, "documents"), _tokenizer())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_read(spark, data_dir, "pages"), URL_RULES, url_filter.labelled_urls(spark))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces of all documents with their place in a training sequence and a checksum of their ids."""
    pieces = packing.token_pieces(docs, _tokenizer(), SEQUENCE).withColumn("ids_crc32", F.crc32("token_ids"))
    return packing.pack(pieces.drop("token_ids"), SEQUENCE)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences."""
    return pack_documents(_read(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.mark_copies(_read(spark, data_dir, "documents")).select("doc_id", "copies.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each that stays."""
    return near_dedup.near_duplicates(_read(spark, data_dir, "documents"))


def sharded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and read every one back from the files."""
    checkpoint_root(spark)
    path = scratch_path(spark, "token-shards")
    token_shards.write_shards(_read(spark, data_dir, "documents"), path, _tokenizer(), VOCABULARY)
    found = token_shards.read_documents(spark, path).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return found.join(token_shards.shard_starts(spark, path), ["partition", "shard"]) \
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def _scored(docs: DataFrame, labels: DataFrame, into: str) -> DataFrame:
    voters = quality_classifier.learn_voters(docs, labels.filter(~held_out(F.col("doc_id"))))
    return quality_classifier.score_quality(docs, voters, into=into)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from labels outside the held-out fifth."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return _scored(docs, _read(spark, data_dir, "labels"), "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = license_scan.scan_licenses(_read(spark, data_dir, "documents").select("doc_id", "text"), LICENSE_PHRASES)
    return found.select("doc_id", "licenses.n_words", F.col("licenses.n_phrases").alias("n_base"), "licenses.first_word",
                        "licenses.last_word", F.col("licenses.phrase_labels").alias("base_labels"), "licenses.labels",
                        "licenses.score")


def lines_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document other documents hold too, and a digest of the lines that stay."""
    found = line_dedup.drop_repeated_lines(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Per document the number of runs of a repeated phrase, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text")).select("doc_id", "repeats.*")
    # The longest first; of equal ones that which starts first, then that of the smallest period.
    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("less"), run["start"].alias("start"), run["period"].alias("period"))))
    written = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"),
        "longest.period", F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(written, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how typical their meetings are in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECE_TOKENIZER), "rb") as file:
        pieces = file.read()
    found = alignment.align_tokens(_read(spark, data_dir, "documents"),
                                   read_tokenizer(os.path.join(folder, BYTE_LEVEL_TOKENIZER)), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    linked = stored(found.select("doc_id", "n_a", "n_b", "links", digest), "aligned-tokens")
    return alignment.rate_links(linked).select("doc_id", "n_a", "n_b", F.col("rated.n_links").alias("n_groups"), "rated.*", "groups_sha256")


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have yet."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = _unused(docs, "score")
    return _scored(docs, labels, score).filter(F.col(score) >= GOOD_SCORE).select(*docs.columns)


def keep_regular(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rules = _unused(docs, "rules")
    judged = quality_rules.judge(docs, labels, into=rules)
    return judged.filter(F.col(f"{rules}.kept") & ~too_poor(rules)).select(*docs.columns)


def keep_distinct(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of equal texts."""
    copies = _unused(docs, "copies")
    return exact_dedup.mark_copies(docs, into=copies).filter(f"{copies}.kept").select(*docs.columns)


def keep_different(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Ids decide, so all rows with that id stay, and so do rows without an id.
    """
    marked = near_dedup.near_duplicates(docs)
    dropped = stored(marked.filter(~F.col("kept")).select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
