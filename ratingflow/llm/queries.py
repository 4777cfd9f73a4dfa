"""One report per corpus operator, each over its whole table: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import (
    collocations,
    embedding_dedup,
    exact_dedup,
    language_id,
    main_text,
    mixing,
    near_dedup,
    pieces,
    quality,
    token_counts,
    toxicity,
    warc,
    whitening,
)
from ratingflow.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from labels outside the held-out quarter."""
    docs, labels = documents(spark, root), spark.read.parquet(table_path(root, "labels"))
    held_out = language_id.in_fold("doc_id", 4, 2)
    model = toxicity.fit(toxicity.labelled_sample(docs, labels.where(~held_out)))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    found = exact_dedup.find_copies(documents(spark, root))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, similarity of 0.85 or more."""
    return near_dedup.near_copies(documents(spark, root), words=3, percent=85)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.plan_mix(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts, and whether it is good enough to stay."""
    return quality.judge(documents(spark, root)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.col("good").alias("good_probability"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(spark.read.parquet(table_path(root, "pages")))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    return pieces.encoding_digests(documents(spark, root), tokenizer_file(PIECE_MODEL))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out third."""
    docs = documents(spark, root)
    held_out = language_id.in_fold("doc_id", 3, 1)
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from WARC archives, with equal payloads stored once."""
    records = warc.archive_pages(spark, spark.read.parquet(table_path(root, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(documents(spark, root), tokenizer_file(BYTE_TOKENIZER), TOKEN_LIMIT)


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its links and its group: the same label, and a cosine of 0.93 or more."""
    return embedding_dedup.near_copies(spark.read.parquet(table_path(root, "embeddings")), limit=0.93)


def top_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words are most bound to each other."""
    return collocations.collocations(documents(spark, root), longest=5, least=100, best=2000)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the four main components, with a variance of one each."""
    return whitening.whiten(spark.read.parquet(table_path(root, "embeddings")), wanted=4)
