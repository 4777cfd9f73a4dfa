"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that the one before it kept and returns those that go on;
the last returns their token ids.  ``run`` stores every stage's result in the shared work
folder, so a stage never repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import exact_dedup, language_id, mixing, near_dedup, pieces, queries
from ratingflow.llm.common import stored

#: Documents whose profile is less like that of any known language aren't text in one.
MIN_LANGUAGE_SCORE = 0.05


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language and state it; known are those that ``lang`` names."""
    model = language_id.fit(docs)
    known = (F.col("language") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    found = language_id.with_language(docs, model).where(known)
    return found.select(*(F.col("language" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target asks for, in shuffled shards."""
    return mixing.mix(docs, number=mixing.file_row())


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return pieces.encode_texts(docs, queries.tokenizer_file(queries.PIECE_MODEL))


STAGES = [
    ("language identification", identify_language),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; the encoded documents."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
