"""Exact copies of documents, found by comparing recipes instead of texts.

A text is cut into chunks at places that its own content defines.  Each chunk gets a
64-bit identifier, verified over the whole corpus against a SHA-256 digest, and a text's
recipe is the ordered list of its chunks' identifiers.  Equal texts have equal recipes,
which are hundreds of times shorter, so long texts never move between machines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import stored, whole_text

#: A chunk ends after a sentence whose successor starts with A or O, at the text's end, or after 4096 characters.
CHUNK = r"(?s).{1,4096}?(?:[.!?\n]\s?(?=[AO])|\z)|.{1,4096}"


def _digest(chunk: Column) -> Column:
    """60 bits of a chunk's SHA-256, which an aggregate compares as a number."""
    return F.conv(F.substring(F.sha2(chunk, 256), 1, 15), 16, 10).cast("long")


def identify(
    df: DataFrame, fingerprint: Callable[[Column], Column] = F.xxhash64, row: Column | None = None
) -> DataFrame:
    """Per row of ``df``: ``row``, ``doc_id``, ``text_sha256``, ``recipe`` and ``exceptions``.

    ``recipe`` lists the chunks' fingerprints.  Should two different chunks of the corpus
    share a fingerprint, ``exceptions`` tells them apart: it lists, by place, the digests
    of such chunks, and is null in all other texts.
    """
    text = df.select(
        (F.monotonically_increasing_id() if row is None else row).alias("row"), F.col("doc_id"), whole_text().alias("text")
    )
    chunks = F.transform(
        F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)),
        lambda chunk: F.struct(fingerprint(chunk).cast("long").alias("id"), _digest(chunk).alias("digest")),
    )
    rows = stored(text.select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"), chunks.alias("chunks")), "chunks")
    shared = stored(
        rows.select(F.explode("chunks").alias("chunk"))
        .groupBy("chunk.id")
        .agg(F.min("chunk.digest").alias("low"), F.max("chunk.digest").alias("high"))
        .where("low <> high")
        .select("id"),
        "shared-fingerprints",
    )
    exceptions = (
        rows.select("row", F.posexplode("chunks").alias("place", "chunk"))
        .select("row", "place", "chunk.id", "chunk.digest")
        .join(shared, "id")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("exceptions"))
    )
    return rows.join(exceptions, "row", "left").select(
        "row", "doc_id", "text_sha256", F.col("chunks.id").alias("recipe"), "exceptions"
    )


def find_copies(
    df: DataFrame, fingerprint: Callable[[Column], Column] = F.xxhash64, row: Column | None = None
) -> DataFrame:
    """Per row of ``df``: ``row``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts the one with the largest ``doc_id`` stays; a null id is the
    smallest, and of rows that repeat the id too one stays.  A null text counts as empty.
    Other columns of ``df`` play no part.  ``row`` may give the rows' numbers.
    """
    rows = stored(identify(df, fingerprint, row), "recipes")
    same = F.struct("recipe", "exceptions")
    groups = stored(
        rows.groupBy("recipe", "exceptions")
        .agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(same.alias("same"), "last", "group_size"),
        "copies",
    )
    # Groups are few and come from a table, so Spark sends them to the rows or splits a group of very many copies.
    found = rows.join(groups, same.eqNullSafe(F.col("same")), "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "row",
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("last.row"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(df: DataFrame) -> DataFrame:
    """``df`` without the rows whose text another row keeps; all columns stay.

    The numbered rows are stored, as another scan could number them differently.
    """
    numbered = stored(
        df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered"
    )
    copies = find_copies(numbered.select("row", "document.doc_id", "document.text"), row=F.col("row"))
    dropped = stored(copies.where("not kept").select("row"), "dropped-copies")
    return numbered.join(dropped, "row", "left_anti").select("document.*")
