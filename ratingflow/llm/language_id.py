"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of ones and minus ones.  An n-gram's vector is
the product of its letters' vectors, each rotated by its place; a text's profile is the
sum over its n-grams, a language's prototype that over its training texts.  Texts go to
the language whose prototype has the largest cosine with their profile.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.llm.common import SLICE_ROWS, map_columns, whole_text

UNKNOWN = "und"
DIMENSIONS = 1024
SIZE = 3  # letters in an n-gram
CODEBOOK = 8192  # letters whose code points differ by a multiple of this share a vector
GAP = 32  # stands for whatever is between two words
BLOCK = 4096  # n-grams whose vectors are made at a time
HELD = 200_000  # n-grams, of all languages together, that a task counts before it bundles them


@lru_cache(maxsize=1)
def _letters(dimensions: int) -> np.ndarray:
    return np.random.default_rng(20_240_601).choice(np.array([-1, 1], np.int8), (CODEBOOK, dimensions))


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the distinct n-grams of a text's lower-cased words, and how often each occurs.

    Anything but letters parts words; n-grams reach over one gap at most to either side.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    if not codes.size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    known, places = np.unique(codes, return_inverse=True)
    letters = np.array([c if chr(c).isalpha() else GAP for c in known.tolist()], np.uint32)
    if (letters == GAP).all():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.where(letters == GAP, GAP, letters % CODEBOOK).astype(np.int64)
    row = letters[places]
    row = np.concatenate([[GAP], row[(row != GAP) | np.append(True, row[:-1] != GAP)], [GAP]])
    width = row.size - SIZE + 1
    code = sum(row[k : k + width] * CODEBOOK ** (SIZE - 1 - k) for k in range(SIZE))
    return np.unique(code, return_counts=True)


def vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """The vectors of n-grams: letters' vectors, rotated by place and multiplied."""
    table = _letters(dimensions)
    out = np.ones((codes.size, dimensions), np.int8)
    for place in range(SIZE):
        letter = codes // CODEBOOK ** (SIZE - 1 - place) % CODEBOOK
        out *= np.roll(table, place, axis=1)[letter]
    return out


def profiles(texts: list[str], dimensions: int) -> np.ndarray:
    """One row per text: the sum of its n-grams' vectors; zero for a text without letters."""
    found = [ngrams(t) for t in texts]
    codes, places = np.unique(np.concatenate([c for c, _ in found] or [[]]).astype(np.int64), return_inverse=True)
    rows = np.repeat(np.arange(len(texts)), [c.size for c, _ in found])
    counts = np.concatenate([n for _, n in found] or [[]]).astype(np.float32)
    order = np.argsort(places, kind="stable")
    rows, places, counts = rows[order], places[order], counts[order]
    out = np.zeros((len(texts), dimensions), np.float32)
    for start in range(0, codes.size, BLOCK):
        lo, hi = np.searchsorted(places, [start, start + BLOCK])
        some = codes[start : start + BLOCK]
        part = np.zeros((len(texts), some.size), np.float32)
        part[rows[lo:hi], places[lo:hi] - start] = counts[lo:hi]
        out += part @ vectors(some, dimensions).astype(np.float32)
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their prototypes, as rows of length one."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and cosine (0 to 1) of each text; ``und`` and 0 without letters or without a known language."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        found = profiles(texts, self.prototypes.shape[1])
        length = np.linalg.norm(found, axis=1)
        cosines = found @ self.prototypes.T / np.maximum(length, 1e-9)[:, None]
        best = cosines.argmax(axis=1)
        return (
            [self.languages[b] if n else UNKNOWN for b, n in zip(best, length, strict=True)],
            [float(min(1.0, max(0.0, c[b]))) if n else 0.0 for c, b, n in zip(cosines, best, length, strict=True)],
        )


def fit(df: DataFrame, text: str = "text", language: str = "lang", dimensions: int = DIMENSIONS) -> LanguageModel:
    """Prototypes of the languages in ``df``, from all its rows with a text and a language.

    Each task bundles its texts to one vector per language; Spark sums these, so a
    language with most of the rows burdens no task.  The driver gets one vector per
    language.
    """
    labelled = df.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(text, language)

    def bundles(batches):
        import pyarrow as pa

        sums: dict[str, dict[int, int]] = {}
        out: dict[str, np.ndarray] = {}

        def flush(name):
            seen = sums.pop(name)
            codes = np.fromiter(seen.keys(), np.int64, len(seen))
            counts = np.fromiter(seen.values(), np.float64, len(seen))
            total = out.setdefault(name, np.zeros(dimensions))
            for start in range(0, codes.size, BLOCK):
                some = slice(start, start + BLOCK)
                total += counts[some] @ vectors(codes[some], dimensions)

        held = 0
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                columns = batch.slice(start, SLICE_ROWS).columns
                for t, name in zip(*(c.to_pylist() for c in columns), strict=True):
                    seen = sums.setdefault(name, {})
                    held -= len(seen)
                    codes, counts = ngrams(t)
                    for code, count in zip(codes.tolist(), counts.tolist(), strict=True):
                        seen[code] = seen.get(code, 0) + count
                    held += len(seen)
                    if held > HELD:
                        for known in list(sums):
                            flush(known)
                        held = 0
        for name in list(sums):
            flush(name)
        yield pa.RecordBatch.from_pydict({"name": list(out), "total": [v.tolist() for v in out.values()]}) if out else (
            pa.RecordBatch.from_arrays([pa.array([], pa.string()), pa.array([], pa.list_(pa.float64()))], ["name", "total"])
        )

    totals = (
        labelled.mapInArrow(bundles, "name string, total array<double>")
        .select("name", F.posexplode("total"))
        .groupBy("name", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("name")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("total"))
        .orderBy("name")
        .collect()
    )
    prototypes = np.array([[v.value for v in r.total] for r in totals], np.float32).reshape(len(totals), dimensions)
    # What all languages share says nothing about any of them.
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return LanguageModel(tuple(r.name for r in totals), prototypes)


def identify(df: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``lang_pred`` and ``score``, the cosine with that language's prototype.

    A text that is null, empty or without letters is ``und`` with score 0, as is every text
    if the model knows no language.  Repeated keys are predicted row by row.
    """
    kind = df.schema[key].dataType.simpleString()
    return map_columns(
        df.select(key, whole_text(text).alias("text")),
        lambda: lambda keys, texts: (keys, *model.predict(texts)),
        f"`{key}` {kind}, lang_pred string, score double",
    )


def with_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every row of ``df`` as a struct ``row``, with the predicted ``language`` and its ``score`` beside it.

    The struct keeps all columns whatever their names; null texts are predicted as empty ones.
    Rows pass through one Python step, so a filter on the prediction never repeats it.
    """
    packed = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"))

    def predict(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS).column(0)
                names, scores = model.predict([t or "" for t in pc.struct_field(rows, text).to_pylist()])
                yield pa.RecordBatch.from_arrays([rows, pa.array(names), pa.array(scores)], ["row", "language", "score"])

    schema = StructType([*packed.schema.fields]).add("language", "string").add("score", "double")
    return packed.mapInArrow(predict, schema)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts dealt by the CRC-32 of its key; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
