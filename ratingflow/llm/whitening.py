"""Whitening of embeddings along their main components.

The components come from subspace iteration: a block of vectors is multiplied by a
Chebyshev polynomial of the covariance, which damps the unwanted part of the spectrum, and
made orthogonal; the best vectors inside it follow from a small eigenproblem.  This is
repeated until the remaining error is small enough.  The covariance itself is never formed:
every step is one pass over the centred rows, of which only a small block is summed up.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import map_columns, stored

SCALE = 256  # steps in an entry of one
GUARD = 12  # further vectors in the block, which speed up the wanted ones
DEGREE = 12  # of the polynomial
EXACT = 1e-13  # error that certifies a component, relative to the largest eigenvalue
MOST_TURNS = 200


@dataclass(frozen=True)
class Whitener:
    """What a fit learned: rows ``n``, their ``sums``, components as columns, eigenvalues and the total variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of rows along the components, with a variance of one each."""
        return (x - np.array(self.sums, float) / self.n) @ self.components / np.sqrt(self.eigenvalues)

    def deviation(self, x: list[int]) -> int:
        """The squared distance from the mean, times n squared, without rounding."""
        return sum((self.n * a - s) ** 2 for a, s in zip(x, self.sums, strict=True))


def summed(fit: DataFrame, apply: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over blocks of rows (``x``) of what ``apply`` makes of each, an array of ``shape``."""

    def task(batches):
        total = np.zeros(shape)
        for batch in batches:
            x = batch.column(0)
            total += apply(x.flatten().to_numpy().reshape(len(x), -1).astype(float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    parts = fit.select("x").mapInArrow(task, "place long, value double")
    total = np.zeros(shape[0] * shape[1])
    for r in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[r.place] = r.value
    return total.reshape(shape)


def main_components(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their vectors; ``product`` multiplies it by a block."""
    width = min(size, wanted + GUARD)
    block = np.linalg.qr(np.random.default_rng(size).standard_normal((size, width)))[0]
    for _ in range(MOST_TURNS):
        image = product(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        error = np.linalg.norm((image - block * values)[:, :wanted], axis=0).max()
        if error <= EXACT * math.sqrt(size) * max(values[0], 0) or values[0] <= 0:
            return np.maximum(values[:wanted], 0), block[:, :wanted]
        # Eigenvalues from 0 to that of the block's last vector are damped, larger ones grow.
        half = max(values[-1], 1e-9 * values[0]) / 2
        first = scale = half / (half - values[0])
        before, block = block, (image - half * block) * scale / half
        for _ in range(DEGREE - 1):
            after = 1 / (2 / first - scale)
            before, block = block, 2 * after / half * (product(block) - half * block) - scale * after * before
            scale = after
        block = np.linalg.qr(block)[0]
    raise ArithmeticError(f"components are not certain after {MOST_TURNS} turns")


def fit(vectors: DataFrame, wanted: int) -> Whitener | None:
    """Components of the distinct vectors in ``x``; those without variance are left out, None without rows."""
    distinct = stored(vectors.select("x").distinct(), "fit-list")
    totals = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n"))
    totals = sorted(totals.collect())
    if not totals:
        return None
    n, sums = totals[0].n, [int(r.s) for r in totals]
    mean, size = np.array([s / n for s in sums]), len(sums)
    values, components = main_components(
        lambda q: summed(distinct, lambda x: (x - mean).T @ ((x - mean) @ q), q.shape) / n, size, min(wanted, size)
    )
    trace = float(summed(distinct, lambda x: ((x - mean) ** 2).sum(axis=0)[None, :], (1, size)).sum() / n)
    some = values > 1e-12 * trace
    model = Whitener(n, sums, components[:, some], values[some], trace, 0.0)
    k = int(some.sum())
    if not k:
        return model
    centre = summed(distinct, lambda x: model.whiten(x).sum(axis=0)[None, :], (1, k)) / n
    spread = summed(distinct, lambda x: (model.whiten(x) - centre).T @ (model.whiten(x) - centre), (k, k)) / n
    return Whitener(n, sums, model.components, model.eigenvalues, trace, float(np.abs(spread - np.eye(k)).max()))


def whiten(df: DataFrame, wanted: int = 4) -> DataFrame:
    """Rows of ``df`` (``vec_id``, ``embedding``) along their first ``wanted`` components, one row for each.

    Entries are first rounded down to steps of 1/256.  Returned are ``vec_id``, ``component``
    (from 1), ``n`` (distinct vectors, which the fit is made of), ``deviation`` (squared
    distance from the mean times n squared, exact), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the whitened
    covariance is from the identity).  Vectors that are null or empty or have null or
    non-finite entries are left out, as are those of another length than most (the longer
    on a tie).  Null and repeated ids are treated like others.  Components without variance
    have no rows, so a table of equal vectors gives none.
    """
    entries = F.col("embedding")
    unsound = F.exists(entries, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform(entries, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    vectors = stored(df.where(~unsound & (F.size(entries) > 0)).select("vec_id", steps.alias("x")), "steps")
    lengths = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    vectors = vectors.where(F.size("x") == (lengths[0].size if lengths else 0))
    model = fit(vectors, wanted)

    def apply(ids, rows):
        k = model.eigenvalues.size
        coordinates = model.whiten(np.array(rows, float)).ravel()
        shares = (model.eigenvalues / model.trace).tolist() if k else []
        deviations = [d for x in rows for d in [model.deviation(x)] * k]
        several = len(rows) * k
        components = list(range(1, k + 1)) * len(rows)
        ids = [i for i in ids for _ in range(k)]
        return ids, components, [model.n] * several, deviations, coordinates, shares * len(rows), [model.identity_error] * several

    kind = df.schema["vec_id"].dataType.simpleString()
    return map_columns(
        vectors,
        lambda: apply,
        f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )
