"""Near copies of documents, by MinHash with fast similarity sketches.

A document is the set of its word shingles.  A sketch hashes the whole set into bins,
round after round, until every bin is filled, so it costs little more than one pass over
the set.  Documents that agree in a band of their sketches meet in a bucket, and links
are confirmed on the full sets.

The members of a bucket are first compared with two of them: the one that meets the most
others in all its buckets, which lies in the middle of a group of copies, and one by chance,
so that a document meets other partners in each of its buckets.  Links lead on, so this joins
most of a group without comparing all its pairs.  Where a bucket's members are still apart,
all pairs across that gap are compared that share enough for a link by their rarest shingles.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import map_columns, stored, whole_text
from ratingflow.llm.graph import connected_components

ROWS = 5  # sketch coordinates in a band
PART = 1024  # documents with the same item that are compared in one go, on average
MISS = 1e-6  # chance that two documents just similar enough meet in no bucket
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint64(2**64 - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``words`` words; A-Z count as a-z.

    A text of fewer words is one shingle; one without words has none.
    """
    parts = text.encode().lower().split()  # in bytes, both know ASCII only
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    width = min(words, hashes.size)
    out = np.full(hashes.size - width + 1, np.uint64(width))
    for k in range(width):
        out = mix(out + GOLDEN) + hashes[k : k + out.size]
    return np.unique(mix(out))


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of a set: two sets agree in a coordinate with the chance of their similarity."""
    out, bins = np.full(size, EMPTY), np.uint64(size)
    for turn in range(2 * size):
        value = mix(items + np.uint64((turn + 1) * int(GOLDEN) % 2**64))
        ranked = (value >> np.uint64(9)) | (np.uint64(turn) << np.uint64(55))  # later rounds never replace earlier ones
        if turn < size:
            np.minimum.at(out, ((value & np.uint64(0xFFFFFFFF)) * bins >> np.uint64(32)).astype(np.int64), ranked)
        elif out[turn - size] == EMPTY:  # at last, each bin that is still empty takes the whole set
            out[turn - size] = ranked.min()
        if EMPTY not in out:
            break
    return out


def band_keys(items: np.ndarray, bands: int) -> np.ndarray:
    """One bucket key per band of the set's sketch."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in sketch(items, bands * ROWS).reshape(bands, ROWS).T:
        keys = mix(keys + GOLDEN) + column
    return mix(keys).view(np.int64)


def similar(items: bytes, others: bytes, percent: int) -> bool:
    """Whether two sets, given as sorted hashes, have a Jaccard similarity of ``percent`` or more."""
    a, b = np.frombuffer(items, np.uint64), np.frombuffer(others, np.uint64)
    if 100 * min(a.size, b.size) < percent * max(a.size, b.size):
        return False
    shared = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), b.size - 1)] == a)
    return bool(100 * shared >= percent * (a.size + b.size - shared))


def _bucket_pairs(members: DataFrame) -> DataFrame:
    """Pairs of every member of a bucket (``key``, ``id``, ``n`` members) with the bucket's two pivots."""
    weights = stored(members.groupBy("id").agg(F.sum("n").alias("weight")), "weights")
    pivots = stored(
        members.join(weights, "id")
        .groupBy("key")
        .agg(
            F.array_distinct(
                F.array(F.max_by("id", F.struct("weight", "id")), F.max_by("id", F.struct(F.xxhash64("key", "id"), "id")))
            ).alias("pivots")
        ),
        "pivots",
    )
    return members.join(pivots, "key").select("id", F.explode("pivots").alias("pivot")).where("id <> pivot")


def _missed_pairs(sets: DataFrame, members: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents in different components that may be similar, of buckets that components divide.

    Put the items of all sets in one order.  Two similar sets then share an item after which,
    itself counted, both have enough items left to be similar.  Items that only one component
    holds come first, then rare ones, so few sets have enough left at an item they share.
    """
    placed = stored(
        members.where("n > 2")
        .join(components, "id", "left")
        .select("key", "id", F.coalesce("component", "id").alias("component")),
        "placed",
    )
    divided = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    apart = placed.join(divided, "key", "left_semi").select("id", "component").distinct()
    items = stored(
        map_columns(
            sets.join(apart, "id").select("id", "component", "items"),
            lambda: lambda ids, components, sets: (ids, components, [np.frombuffer(s, np.int64) for s in sets]),
            "id long, component long, items array<long>",
        ).select("id", "component", F.size("items").alias("size"), F.explode("items").alias("item")),
        "items",
    )
    shared = (
        items.groupBy("item")
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high")
        .select("item", "n")
    )
    ordered = (
        items.join(shared, "item")
        .groupBy("id", "component", "size")
        .agg(F.array_sort(F.collect_list(F.struct("n", "item")))["item"].alias("items"))
    )
    heads = stored(
        ordered.select("id", "component", "size", F.size("items").alias("left"), F.posexplode("items").alias("at", "item"))
        .withColumn("left", F.col("left") - F.col("at"))
        .where(F.col("left") * 100 >= F.col("size") * percent)
        .drop("at"),
        "heads",
    )
    # Only documents outside an item's largest component look for others, which a frequent item deals out in parts.
    holders = (
        heads.groupBy("item", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("item")
        .agg(
            F.max(F.struct("n", "component"))["component"].alias("main"),
            F.ceil(F.sum("n") / PART).alias("parts"),
            F.count("*").alias("components"),
        )
        .where("components > 1")
        .drop("components")
    )
    held = stored(heads.join(holders, "item"), "held")
    strays = held.where("component <> main").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    others = held.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    a, b = strays.alias("a"), others.alias("b")
    enough = F.least("a.left", "b.left") * (100 + percent) >= (F.col("a.size") + F.col("b.size")) * percent
    same = (F.col("a.item") == F.col("b.item")) & (F.col("a.part") == F.col("b.part"))
    pairs = a.join(b, same & (F.col("a.component") != F.col("b.component")) & enough)
    return pairs.select(F.col("a.id").alias("id"), F.col("b.id").alias("pivot"))


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``): those of ``pairs`` (``id``, ``pivot``) whose full sets are similar."""
    pairs = pairs.select(F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).distinct()
    both = stored(pairs, "pairs").join(sets.toDF("a", "items"), "a").join(sets.toDF("b", "others"), "b")
    linked = map_columns(
        both.select("a", "b", "items", "others"),
        lambda: lambda a, b, x, y: (a, b, [similar(i, j, percent) for i, j in zip(x, y, strict=True)]),
        "a long, b long, linked boolean",
    )
    return stored(linked.where("linked").select("a", "b"), "confirmed")


def _components(texts: DataFrame, buckets: DataFrame, words: int, percent: int) -> DataFrame:
    """``id`` and ``component`` of documents that links connect, from their buckets (``key``, ``id``).

    Links with the pivots join most copies; what these leave apart is compared in full, so
    in the end no two similar documents of a bucket are in different components.
    """
    sizes = stored(buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    members = stored(buckets.join(sizes, "key"), "buckets")
    # The texts move once, for both comparisons.
    sets = stored(
        map_columns(
            texts.join(members.select("id").distinct(), "id", "left_semi").select("id", "text"),
            lambda: lambda ids, texts: (ids, [shingles(t, words).tobytes() for t in texts]),
            "id long, items binary",
        ).dropDuplicates(["id"]),
        "shingles",
    )
    links = _confirmed(sets, _bucket_pairs(members), percent)
    components = stored(connected_components(links), "components")
    found = _confirmed(sets, _missed_pairs(sets, members, components, percent), percent)
    return stored(connected_components(components.toDF("a", "b").unionByName(found)), "components")


def near_copies(df: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``df``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their shingle sets is ``percent`` or
    more; ``component_id`` is the smallest id that links lead to, and that document is kept.
    A document without words (or a null text) is linked with nothing.  Rows that repeat an id
    have one component; if their texts differ, it is the smallest that any of them leads to.  Rows with a null id are left alone:
    their component is null and they are kept.  Other columns play no part.
    """
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))
    texts = df.select(F.col("doc_id").cast("long").alias("id"), whole_text().alias("text"))

    def describe(ids, texts):
        found = [shingles(t, words) for t in texts]
        return (
            ids,
            [x.size for x in found],
            [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if x.size else None for x in found],
            [band_keys(x, bands) if x.size else [] for x in found],
        )

    rows = stored(
        map_columns(texts, lambda: describe, "id long, n_shingles long, digest binary, bands array<long>"), "sketches"
    )
    # Documents with the same set are one node, named by the smallest id.
    named = rows.where("id is not null and digest is not null")
    nodes = stored(
        named.groupBy("digest").agg(F.min("id").alias("node"), F.min_by("bands", "id").alias("bands"), F.count("*").alias("n")),
        "nodes",
    )
    buckets = nodes.select(F.explode("bands").alias("key"), F.col("node").alias("id"))
    components = _components(texts, buckets, words, percent)
    same = stored(nodes.where("n > 1").select("digest", "node"), "equal-sets")
    twins = named.select("id", "digest").join(same, "digest").where("id <> node").select("id", "node").distinct()
    twins = twins.join(components.withColumnRenamed("id", "node"), "node", "left")
    components = components.unionByName(twins.select("id", F.coalesce("component", "node").alias("component")))
    components = stored(components.groupBy("id").agg(F.min("component").alias("component")), "components")
    component = F.coalesce("component", "id")
    return rows.join(components, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_copies(df: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``df`` without the rows whose document ``near_copies`` doesn't keep; all columns stay."""
    dropped = stored(near_copies(df, words, percent).where("not kept").select("doc_id").distinct(), "near-copies")
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"))
    return rows.join(dropped, F.col("row.doc_id") == F.col("doc_id"), "left_anti").select("row.*")
