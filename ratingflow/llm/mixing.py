"""Mixing sources to target weights.

Each source gets a target number of words.  Its documents are laid out in a random order
and taken from the start, a second time where the target exceeds the source.  What is
taken is cut into blocks, and a splitting tree deals every source's exact quota of blocks
to the output shards: each node sends a random half of its blocks to either side, so the
sources' shares in a shard follow the multivariate hypergeometric distribution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.common import WORD, stored, whole_text

WEIGHTS = (3, 1, 2)  # by the sources' order, repeating
SLICES = 1024  # parts of a source whose documents are put in order apart from each other
BLOCK_WORDS = 1 << 17  # at least
MOST_BLOCKS = 1 << 17  # of all sources; blocks grow beyond it, so the tables about them stay small
SHARD_BLOCKS = 16  # at most, on average


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per ``source``: its number ``no``, ``source_size`` and ``target`` in words.

    Sources by code point, null last, weigh ``weights``, repeating.  Together the targets
    are ``share`` times all words, and none exceeds ``most`` times its source: what is over
    goes to the others by weight.  The windows hold one row per source.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.col("no") % len(weights) + 1).cast("int")
    sources = (
        sums.withColumn("no", F.row_number().over(order) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place))
        .withColumn("cap", most * F.col("source_size"))
    )
    # Sources reach their cap in this order as the common level of words per weight rises.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "no")
    every = Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.sum("cap").over(rising) + F.col("cap")
    weight_left = F.sum("weight").over(every) - F.sum("weight").over(rising) + F.col("weight")
    levels = sources.withColumn("level", left / weight_left).withColumn(
        "open", F.col("cap") > F.col("level") * F.col("weight")
    )
    level = F.min_by(F.when(F.col("open"), F.col("level")), F.when(F.col("open"), F.col("cap") / F.col("weight")))
    return levels.withColumn("final", level.over(every)).select(
        "source",
        "no",
        "source_size",
        F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def deal_blocks(sources: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """The shard of every block of every source: ``no``, ``block``, ``shard``.

    One row stands for a whole block, so even the tree's root is a small table.
    """
    last = F.greatest(F.ceil(F.col("target") / block_words).cast("int") - 1, F.lit(0))
    blocks = sources.select("no", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    n_blocks = blocks.count()
    depth = max(0, -(-n_blocks // shard_blocks) - 1).bit_length()
    node = blocks.withColumn("shard", F.lit(0).cast("long"))
    for level in range(depth):
        chance = F.xxhash64(F.lit(seed), F.lit(level), "no", "block")
        within = Window.partitionBy("shard")
        rank = F.row_number().over(within.orderBy(chance, "no", "block"))
        node = node.select(
            "no",
            "block",
            (F.col("shard") * 2 + (rank * 2 > F.count("*").over(within) + 1).cast("long")).alias("shard"),
        )
    return stored(node, "mix-blocks")


def file_row() -> Column:
    """A row's place in the files of its table."""
    return F.struct("_metadata.file_path", "_metadata.row_index")


def _chance(seed: int, doc_id: str, text: str) -> Column:
    """A document's place in its source's random order, which doesn't depend on how the table is scanned."""
    return F.xxhash64(F.lit(seed), F.col(doc_id), whole_text(text))


def _slice(chance: str) -> Column:
    return F.pmod(F.col(chance), F.lit(SLICES))


def _lay_out(
    df: DataFrame, weights: Sequence[float], share: float, most: int, block_words: int, shard_blocks: int, seed: int, row: Column
) -> tuple[DataFrame, int]:
    """Every row's place in the order of its source, with its ``blocks`` and their ``shards``, null where it isn't taken.

    Also returns how many times larger than ``block_words`` the blocks had to be.
    """
    sizes = stored(
        df.select(
            row.alias("row"),
            "doc_id",
            "source",
            _chance(seed, "doc_id", "text").alias("chance"),
            F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    sources = stored(source_targets(sizes, weights, share, most), "mix-sources")
    words = sources.agg(F.sum("target")).first()[0] or 0
    growth = max(1, math.ceil(words / MOST_BLOCKS / block_words))
    block_words *= growth
    dealt = deal_blocks(sources, block_words, shard_blocks, seed)

    # A running total over each source in random order: first over slices of it, then within each slice.
    rows = (
        sizes.withColumnRenamed("source", "of")
        .join(sources, F.col("of").eqNullSafe(F.col("source")))
        .drop("of")
        .withColumn("slice", _slice("chance"))
    )
    before = F.sum("words").over(Window.partitionBy("no").orderBy("slice")) - F.col("words")
    slices = (
        rows.groupBy("no", "slice").agg(F.sum("size").alias("words")).select("no", "slice", before.alias("before"))
    )
    within = Window.partitionBy("no", "slice").orderBy("chance", "row")
    placed = rows.join(slices, ["no", "slice"]).withColumn(
        "at", F.col("before") + F.sum("size").over(within) - F.col("size")
    )
    for time in range(most):
        start = F.col("at") + time * F.col("source_size")
        taken = start + F.col("size") / 2 < F.col("target")
        shard = dealt.select("no", F.col("block").alias(f"block{time}"), F.col("shard").alias(f"shard{time}"))
        block = F.when(taken, F.floor(start / block_words).cast("int"))
        placed = placed.withColumn(f"block{time}", block).join(shard, ["no", f"block{time}"], "left")
    blocks, shards = (F.array(*[f"{kind}{t}" for t in range(most)]) for kind in ("block", "shard"))
    return placed.withColumn("blocks", blocks).withColumn("shards", F.array_compact(shards)), growth


def plan_mix(
    df: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: int = 2,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 7,
) -> DataFrame:
    """What the mix takes of each row of ``df``.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (its
    source's, in words), ``shards`` (the output shard of each time the document is taken)
    and ``taken`` (words, repeats counted).  Documents are taken whole, ``most`` times at
    most, so a source misses its target by half a document or less.  A null text has no
    words and a null source is a source of its own.  Repeated rows are taken apart from each
    other, an empty table gives an empty plan, and other columns play no part.  The random order
    comes from ids and texts, so reruns agree however the table is scanned.
    """
    number = F.monotonically_increasing_id()
    placed, _ = _lay_out(df, weights, share, most, block_words, shard_blocks, seed, number)
    return placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "shards",
        (F.size("shards") * F.col("size")).cast("long").alias("taken"),
    )


def mix(
    df: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: int = 2,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 7,
    number: Column | None = None,
) -> DataFrame:
    """The mixed documents, with the columns of ``df``: each as often as ``plan_mix`` takes it.

    Every shard's documents stand together, in random order.  A block is a stretch of its
    source's random order, so a short table of where stretches begin and end tells each
    document its shards, and texts move only once, to their shards.  ``number`` is what tells
    equal rows apart and stays the same on every scan, such as ``file_row()`` for a stored table.  Without it
    the rows are numbered and stored once more, as another scan could number them differently.
    """
    row = F.monotonically_increasing_id() if number is None else number
    numbered = df.select(row.alias("row"), F.struct("*").alias("document"))
    if number is None:
        numbered = stored(numbered, "numbered")
    texts = numbered.select("row", "document.doc_id", "document.source", "document.text")
    placed, growth = _lay_out(texts, weights, share, most, block_words, shard_blocks, seed, F.col("row"))
    place = F.struct("chance", "row")
    stretches = stored(
        placed.where(F.size("shards") > 0)
        .groupBy("source", "slice", "blocks", "shards")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .drop("blocks"),
        "mix-stretches",
    )
    rows = numbered.withColumn("chance", _chance(seed, "document.doc_id", "document.text")).withColumn("part", _slice("chance"))
    inside = (
        F.col("document.source").eqNullSafe(F.col("source"))
        & (F.col("part") == F.col("slice"))
        & place.between(F.col("first"), F.col("last"))
    )
    taken = rows.join(stretches, inside).select("row", "document", "chance", F.posexplode("shards").alias("time", "shard"))
    return (
        taken.withColumn("chance", F.xxhash64("chance", "shard", "time"))
        .withColumn("part", F.pmod("chance", F.lit(growth)))  # shards of larger blocks are spread over tasks
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "chance")
        .select("document.*")
    )
