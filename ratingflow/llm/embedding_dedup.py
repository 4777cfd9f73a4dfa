"""Near copies among embeddings, by binary codes of randomly rotated vectors.

A code holds the signs of a vector after one random rotation.  With the cosine between a
vector and its code stored beside it, the code gives an unbiased estimate of the vector's
cosine with any other, and a bound on the error.  Only pairs that the bound leaves open are
computed again from the vectors themselves.

Vectors of a label meet in cells, cut by the signs of further rotations, so work grows with
their number and not with its square.  A crowded cell is dealt into parts that are compared
two by two; tasks return sums for each vector and never the pairs.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import map_columns, stored
from ratingflow.llm.graph import connected_components

PART = 16_384  # vectors that a task compares with as many others, on average
TILE = 256  # vectors compared at a time inside a task
MISS = 1e-3  # chance that two vectors just similar enough share no cell
ERRORS = 6.0  # standard errors that a bound spans


@lru_cache(maxsize=64)
def rotation(size: int, turn: int) -> np.ndarray:
    """A random rotation of vectors with ``size`` entries, the same in all tasks."""
    q, r = np.linalg.qr(np.random.default_rng([size, turn]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision and of length one."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # so that no square overflows
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of unit vectors, packed to bits, and the cosine of each vector with its code."""
    turned = vectors @ rotation(vectors.shape[1], 0)
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])


def open_below(factors: np.ndarray, size: int, limit: float) -> np.ndarray:
    """The lowest estimate, for each code's factor, at which a cosine may still reach ``limit``."""
    spread = np.sqrt((1 - np.minimum(factors, 1) ** 2) * max(0.0, 1 - limit**2))
    return limit - spread / factors * min(1.0, ERRORS / math.sqrt(max(1, size - 1)))


def cells(vectors: np.ndarray, turn: int, bits: int) -> np.ndarray:
    """Number of each vector's cell at one of the turns, from ``bits`` signs."""
    signs = vectors @ rotation(vectors.shape[1], turn + 1)[:, :bits] >= 0
    return signs @ (1 << np.arange(signs.shape[1], dtype=np.int64))


def turns_needed(bits: int, limit: float) -> int:
    """How often vectors are dealt to cells, so that a pair at ``limit`` shares one but for a chance of MISS."""
    together = (1 - math.acos(limit) / math.pi) ** bits
    return 1 if together == 1 else math.ceil(math.log(MISS) / math.log(1 - together))


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked places ``a`` and ``b``; ``root`` holds the first place of each one's group."""
    while a.size:
        one, two = root[a], root[b]
        apart = one != two
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root[:] = root[root]


def compare(group: pa.Table, limit: float) -> pa.Table:
    """Links of the vectors of one cell, between its parts ``low`` and ``high``: sums per vector."""
    group = group.sort_by("id")
    ids, weights, part = (group[c].to_numpy() for c in ("id", "weight", "part"))
    low, high, turn, bits = (group[c][0].as_py() for c in ("low", "high", "turn", "bits"))
    kind = np.dtype(group["kind"][0].as_py())
    vectors = unit(np.frombuffer(b"".join(group["vector"].to_pylist()), kind).reshape(ids.size, -1))
    size = vectors.shape[1]
    codes = np.frombuffer(b"".join(group["code"].to_pylist()), np.uint8).reshape(ids.size, -1)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (vectors @ rotation(size, 0)).astype(np.float32)
    factors = group["factor"].to_numpy()
    least = (open_below(factors, size, limit) * factors * math.sqrt(size)).astype(np.float32)
    earlier = [cells(vectors, t, bits) for t in range(turn)]
    links, root = np.zeros(ids.size, np.int64), np.arange(ids.size)
    ours, theirs = np.flatnonzero(part == low), np.flatnonzero(part == high)
    for start in range(0, ours.size, TILE):
        rows = ours[start : start + TILE]
        near = turned[rows] @ signs[theirs].T >= least[theirs]
        if low == high:
            near &= theirs > rows[:, None]
        across, down = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        exact = vectors[rows[across]] @ vectors[theirs[down]].T >= limit
        a, b = np.nonzero(exact & near[np.ix_(across, down)])
        a, b = rows[across[a]], theirs[down[b]]
        for cell in earlier:  # a pair counts in the first cell that it shares
            new = cell[a] != cell[b]
            a, b = a[new], b[new]
        np.add.at(links, a, weights[b])
        np.add.at(links, b, weights[a])
        unite(root, a, b)
    some = np.flatnonzero(links)
    return pa.table({"id": ids[some], "links": links[some], "first": ids[root[some]]})


def near_copies(df: DataFrame, limit: float = 0.93, part: int = PART) -> DataFrame:
    """Per row of ``df`` (``vec_id``, ``embedding``, ``label``): ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two vectors of the same label are linked if their cosine is ``limit`` or more.
    ``n_links`` counts the other vectors linked with a row's, ``component_id`` is the smallest
    id that links lead to, and that row is kept.  Equal vectors are compared once, however
    often they occur.  A vector that is null, empty or zero or has null or non-finite
    entries, and one without a label or an id, is linked with nothing; so are vectors of
    different lengths.  Without an id, the component is null and the row is kept.  Rows that
    repeat an id share their links.  Other columns play no part.
    """
    entries = F.col("embedding")
    sound = ~F.exists(entries, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(entries, lambda x: x != 0)
    rows = df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(F.coalesce(sound, F.lit(False)), F.col("label")).alias("label"),
        "embedding",
        F.xxhash64(F.lit(1), "embedding").alias("h1"),
        F.xxhash64(F.lit(2), "embedding").alias("h2"),
    )
    same = ["label", "h1", "h2"]
    sums = (F.min("id").alias("id"), F.count("*").alias("weight"))
    nodes = stored(rows.where("id is not null and label is not null").groupBy(*same, "embedding").agg(*sums), "vectors")
    # Labels with more vectors are cut into more cells.
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / part))).cast("int")
    sizes = stored(nodes.groupBy("label").agg(bits.alias("bits")), "labels")
    kind = "float32" if df.schema["embedding"].dataType.elementType.simpleString() == "float" else "float64"
    label = df.schema["label"].dataType.simpleString()

    def dealt(ids, labels, weights, embeddings, bits):
        out = [[] for _ in range(10)]
        for row in zip(ids, labels, weights, embeddings, bits, strict=True):
            vector = np.array(row[3], kind)
            whole = unit(vector[None, :])
            code, factor = encode(whole)
            for turn in range(turns_needed(row[4], limit)):
                cell = int(cells(whole, turn, row[4])[0])
                found = (*row[:3], vector.tobytes(), code.tobytes(), float(factor[0]), vector.size, row[4], turn, cell)
                for column, value in zip(out, found, strict=True):
                    column.append(value)
        return out

    place = ["label", "size", "turn", "cell"]
    members = stored(
        map_columns(
            nodes.join(sizes, "label").select("id", "label", "weight", "embedding", "bits"),
            lambda: dealt,
            f"id long, label {label}, weight long, vector binary, code binary, factor double, size int, bits int, turn int, cell long",
        ),
        "cells",
    )
    crowded = stored(members.groupBy(*place).agg(F.ceil(F.count("*") / part).alias("parts")).where("parts > 1"), "crowded")
    parts = F.coalesce("parts", F.lit(1))
    pairs = (
        members.join(crowded, place, "left")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .withColumn("kind", F.lit(kind))
    )
    found = stored(
        pairs.groupBy(*place, "low", "high").applyInArrow(lambda t: compare(t, limit), "id long, links long, first long"), "links"
    )
    components = connected_components(found.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id", "left")
    known = nodes.drop("embedding").join(links, "id", "left").withColumnRenamed("id", "node")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id"))
    return rows.drop("embedding").join(known, same, "left").select(
        F.col("id").alias("vec_id"),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce(F.coalesce("links", F.lit(0)) + F.col("weight") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
