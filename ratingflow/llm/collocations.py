"""Phrases whose words stand together far more often than chance would have it.

Phrases are counted level by level, first words, then pairs, then longer ones: a phrase can
only be frequent if its parts are, so each level counts no more than what the one before it
left open.  The frequent phrases then form two sorted streams, one in the order of their
beginnings and one in that of their endings, and merge joins read from these the count of
every left part, right part and extension.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratingflow.llm.common import SLICE_ROWS, stored, whole_text

UNKNOWN = "und"
BREAK = b"."  # stands for all marks that end a piece; no word holds one
MARKS = bytes(BREAK[0] if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))
CHUNK = 8 << 20  # bytes of text that a task counts in one go
BITS = 25  # a filter of frequent phrases has 2**BITS bits, whatever their number
BLOCK = 1 << 15  # bits in a bitmap that Spark builds
OUT_ROWS = 1 << 16  # rows that a task hands over at a time
SALTS = 128  # parts in which a language's best phrases are first looked for
SCHEMA = "lang string, phrase string, words int, n long"


def cut_text(text: str) -> Iterator[bytes]:
    """A text in lower case and with one sign for all its breaks, in parts that end at a break.

    As bytes, ``lower`` and ``split`` know ASCII only.
    """
    data, start = text.encode().lower().translate(MARKS), 0
    while start < len(data):
        stop = data.find(BREAK, start + CHUNK) + 1 or len(data)
        yield data[start:stop]
        start = stop


def phrase_counts(lang: str, texts: list[bytes], sizes: range, frequent: np.ndarray | None):
    """Yields size, phrases and counts of the phrases in some texts of a language.

    ``frequent`` marks the hashes of frequent phrases one word shorter than the first of
    ``sizes``; phrases that hold others are left out.
    """
    tokens = (BREAK + BREAK.join(texts)).replace(BREAK, b" . ").split()
    found = pa.array(tokens, pa.binary()).dictionary_encode()
    words, text = found.dictionary, found.indices.to_numpy().astype(np.int64)  # a break is number 0
    yield 0, pa.array([b""]), np.array([np.count_nonzero(text)])
    start, width = zlib.crc32(lang.encode() + b" "), len(words)
    inside = text > 0
    first, phrases = text, words  # number of the phrase of the present size that starts at each place
    for size in range(1, sizes.stop):
        if size == 1:
            counts = np.bincount(text, minlength=width)
            counts[0] = 0
        else:
            # Both parts that are one word shorter have to be open still.
            inside = inside[:-1] & inside[1:]
            places = np.flatnonzero(inside)
            codes = first[places] * width + text[places + size - 1]
            if size + 1 < sizes.stop:
                codes, number, counts = np.unique(codes, return_inverse=True, return_counts=True)
                first = np.zeros(inside.size, np.int64)
                first[places] = number
            else:
                codes, counts = np.unique(codes, return_counts=True)
            starts, ends = phrases.take(pa.array(codes // width)), words.take(pa.array(codes % width))
            phrases = pc.binary_join_element_wise(starts, ends, b" ")
        if size in sizes:
            some = np.flatnonzero(counts)
            yield size, phrases.take(pa.array(some)), counts[some]
        elif size == sizes.start - 1:
            hashes = np.fromiter((zlib.crc32(p, start) for p in phrases.to_pylist()), np.int64, len(phrases)) % (1 << BITS)
            passed = (frequent[hashes >> 3] >> (hashes & 7).astype(np.uint8) & 1).astype(bool)
            places = np.flatnonzero(inside)
            inside[places] = passed[first[places]]


def count_phrases(docs: DataFrame, sizes: range, frequent: np.ndarray | None = None) -> DataFrame:
    """Counts (``lang``, ``phrase``, ``words``, ``n``) of phrases of these sizes in ``lang`` and ``text``.

    A language's number of words comes as the count of its empty phrase, with size 0.
    """

    def rows(texts):
        for lang, some in texts.items():
            for size, phrases, counts in phrase_counts(lang, some, sizes, frequent):
                for at in range(0, len(phrases), OUT_ROWS):
                    part = phrases.slice(at, OUT_ROWS).cast(pa.string())
                    columns = [pa.repeat(lang, len(part)), part, pa.repeat(pa.scalar(size, pa.int32()), len(part))]
                    columns.append(pa.array(counts[at : at + OUT_ROWS], pa.int64()))
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

    def task(batches):
        texts, held = {}, 0
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                columns = batch.slice(start, SLICE_ROWS).columns
                for lang, text in zip(*(c.to_pylist() for c in columns), strict=True):
                    for part in cut_text(text):
                        texts.setdefault(lang, []).append(part)
                        held += len(part)
                        if held > CHUNK:
                            yield from rows(texts)
                            texts, held = {}, 0
        yield from rows(texts)

    counted = docs.select("lang", "text").mapInArrow(task, SCHEMA)
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """Bits of the hashes of ``phrases`` (``lang``, ``phrase``); its size doesn't depend on their number."""
    place = F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % (1 << BITS)
    blocks = phrases.select((place / BLOCK).cast("int").alias("block"), (place % BLOCK).alias("bit"))
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for r in blocks.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        bits[r.block * BLOCK // 8 : (r.block + 1) * BLOCK // 8] = np.frombuffer(r.bits, np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Counts of all phrases of up to ``longest`` words found ``least`` times or more, and numbers of words."""
    wanted = (F.col("n") >= least) | (F.col("words") == 0)
    found = stored(count_phrases(docs, range(1, 2)).where(wanted), "words")
    for sizes in (range(2, 3), range(3, longest + 1)):
        if sizes:
            shorter = found.where(F.col("words") == sizes.start - 1)
            longer = count_phrases(docs, sizes, phrase_filter(shorter)).where("words > 0").where(wanted)
            found = found.unionByName(stored(longer, "phrases"))
    return found


def collocations(df: DataFrame, longest: int = 5, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each ``lang`` in ``text``: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases have 2 to ``longest`` words of one piece, which marks and line ends close, and are
    found ``least`` times or more (``a``).  Their score is a * n / (l * r) in thousandths for
    the cut into two parts, found ``l`` and ``r`` times, where it is lowest; ``n`` are the
    words of the language.  A phrase that never stands outside a longer one is left out.
    A null language is ``und``, a null text is empty, repeated rows count each time, and other
    columns play no part.  Without frequent phrases the result is empty.
    """
    docs = df.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), whole_text().alias("text"))
    found = frequent_phrases(docs, longest, least)
    counts = found.where("words > 0").select("lang", "phrase", "n")
    totals = stored(found.where("words = 0").select("lang", F.col("n").alias("total")), "totals")
    phrases = found.where("words > 1").withColumnRenamed("n", "a")
    parts = F.split("phrase", " ")
    # An extension by more words is no more frequent than one of those by one word inside it.
    ends = F.array(F.array_join(F.slice(parts, 2, F.size(parts) - 1), " "), F.array_join(F.slice(parts, 1, F.size(parts) - 1), " "))
    extended = phrases.where("words > 2").select("lang", F.explode(ends).alias("phrase"), "a").distinct()
    kept = stored(phrases.join(extended.hint("merge"), ["lang", "phrase", "a"], "left_anti"), "candidates")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.array_join(F.slice(parts, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(parts, F.col("cut") + 1, F.col("words") - F.col("cut")), " ").alias("right"),
    )
    lefts, rights = counts.toDF("lang", "left", "l"), counts.toDF("lang", "right", "r")
    both = cuts.join(lefts.hint("merge"), ["lang", "left"]).join(rights.hint("merge"), ["lang", "right"]).join(totals, "lang")
    # Products pass 64 bits, so they are decimals.
    score = F.expr("cast(1000 * a as decimal(19)) * cast(total as decimal(19)) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    lowest = both.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))
    rows = lowest.select("lang", "phrase", "a", F.col("low.l"), F.col("low.r"), F.col("total").alias("n"), "low.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task gets all phrases of a language.
    for part in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*part).orderBy(*order))
        rows = rows.withColumn("rank", rank.cast("long")).where(F.col("rank") <= best)
    return rows.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
