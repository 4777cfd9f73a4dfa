"""Toxicity scores from a weighted lexicon.

Word beginnings that mark toxic texts are learned from labelled documents.  A text is
folded (look-alike letters and digits become the letters they stand for), scanned for
all of them at once with an Aho-Corasick automaton, and scored by the weights found,
relative to its length.  Matches inside harmless phrases don't count.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import map_columns, stored, whole_text
from ratingflow.llm.near_dedup import shingles

# Letters of other scripts, digits and signs that are written for Latin letters, and these letters.
LOOKALIKES = "авеікмнорсстухѕјԁһԛԝ" + "αβεικνορτυχ" + "ıɑɡ" + "013457@$"
LETTERS = "abeikmhopcctyxsjdhqw" + "abeikvoptux" + "iag" + "oieastas"
# Characters without width, which hide words from a plain search.
INVISIBLE = "­​‌‍⁠﻿"
FOLD = str.maketrans(LOOKALIKES, LETTERS, INVISIBLE)

#: Phrases in which a listed word means no harm.
HARMLESS = (
    "trash can", "trash bin", "trash bag", "trash collection", "clown fish", "class clown", "circus clown",
    "pond scum", "soap scum", "idiot proof", "idiot light", "sore loser", "pathetic fallacy",
)

STEM = range(4, 13)  # lengths of the word beginnings that are tried
SCORE_CUT = 0.3  # score of a text as likely toxic as not


def fold(text: str) -> str:
    """``text`` in lower case, with look-alikes replaced and invisible characters removed."""
    return text.lower().translate(FOLD)


@dataclass
class ToxicityModel:
    """Weights of word beginnings, and the strength at which a text is as likely toxic as not."""

    weights: dict[str, float]
    cut: float = 1.0
    harmless: tuple[str, ...] = HARMLESS
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def _ready(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            found = ahocorasick.Automaton()
            for phrase in self.harmless:
                found.add_word(fold(phrase), (len(phrase), 0.0))
            for stem, weight in self.weights.items():
                found.add_word(stem, (len(stem), weight))
            if len(found):
                found.make_automaton()
            self._automaton = found
        return self._automaton

    def strength(self, text: str) -> float:
        """Sum of the weights found, over the root of the text's length."""
        automaton = self._ready()
        if not len(automaton):
            return 0.0
        text = fold(text)
        found: dict[int, tuple[int, float]] = {}  # the longest match by its start
        for end, (length, weight) in automaton.iter(text):
            start = end - length + 1
            if not (start and text[start - 1].isalnum()):
                found[start] = (end, weight)
        total, covered = 0.0, -1
        for start in sorted(found):
            end, weight = found[start]
            if not weight:
                covered = max(covered, end)
            elif start > covered:
                total += weight
        return total / math.sqrt(len(text) + 100)

    def score(self, text: str) -> float:
        """From 0 (nothing found) towards 1; 0.3 where toxic and other texts part."""
        strength = self.strength(text)
        return strength / (strength + self.cut * (1 - SCORE_CUT) / SCORE_CUT)


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int = 10_000) -> DataFrame:
    """Texts and ``toxic`` labels of at most ``per_class`` documents of either label.

    Documents are chosen by a hash of their id, so reruns agree.  The ids chosen are
    few whatever the input, so they travel to the documents, not these to them.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit(sample: DataFrame, min_share: float = 0.01, min_weight: float = 4.0) -> ToxicityModel:
    """Learn a model from rows of ``text`` and ``toxic`` (0 or 1).

    A word beginning is listed if it occurs in at least ``min_share`` of the toxic texts
    and its log odds are ``min_weight`` or more.  Copies of a text count once: texts with
    the same smallest hash of three words in a row are taken for copies.  Without toxic
    texts the model is empty and scores everything 0.
    """
    sample = stored(sample.select(whole_text().alias("text"), F.col("toxic").cast("int").alias("toxic")), "toxicity-sample")

    def words(texts, toxic):
        out = []
        for text, label in zip(texts, toxic, strict=True):
            distinct = set(re.findall(r"[^\W\d_]{4,}", fold(text)))
            sketch = shingles(text, 3).view(np.int64)[:1].tolist()
            out += [(w, label, *sketch) for w in distinct]
        return list(zip(*out, strict=True)) or [[], [], []]

    seen = map_columns(sample, lambda: words, "word string, toxic int, sketch long")
    pairs = stored(
        seen.distinct()
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")),
        "toxicity-words",
    )
    sizes = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n_toxic, n_other = sizes[0] or 0, sizes[1] or 0
    if not n_toxic:
        return ToxicityModel({})
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n_other + 1))
    stems = pairs.select(
        F.expr(
            f"explode(transform(sequence({STEM[0]}, least(length(word), {STEM[-1]})), k -> left(word, k)))"
        ).alias("stem"),
        "toxic",
        "other",
    )
    listed = (
        stems.groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= max(3, min_share * n_toxic)) & (weight >= min_weight))
        .select("stem", "toxic", weight.alias("weight"))
        .collect()
    )
    model = ToxicityModel(_shortest({r.stem: (r.toxic, r.weight) for r in listed}))
    found = map_columns(sample, lambda: lambda t, y: ([*map(model.strength, t)], y), "strength double, toxic int")
    model.cut = _best_cut([(r.strength, r.toxic) for r in found.collect()])
    return model


def _shortest(stems: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Weights of the stems, without those that only lengthen another one.

    A stem is first lengthened as far as nearly all of its words agree, so that it
    doesn't catch words that merely begin alike.
    """
    kept: dict[str, float] = {}
    for stem in sorted(stems, key=lambda s: (len(s), s)):
        if any(stem.startswith(k) for k in kept):
            continue
        enough, longer = 0.95 * stems[stem][0], stem
        while longer:
            stem = longer
            longer = next(
                (s for s in stems if len(s) == len(stem) + 1 and s.startswith(stem) and stems[s][0] >= enough), ""
            )
        kept[stem] = stems[stem][1]
    return kept


def _best_cut(found: list[tuple[float, int]]) -> float:
    """The strength that parts toxic from other texts with the fewest errors, amid the gap there."""
    found.sort()
    errors = best = sum(1 for _, toxic in found if not toxic)
    cut = found[0][0] / 2 if found else 1.0
    for k, (strength, toxic) in enumerate(found):
        errors += 1 if toxic else -1
        above = found[k + 1][0] if k + 1 < len(found) else 2 * strength
        if above > strength and errors < best:
            best, cut = errors, (strength + above) / 2
    return cut or 1.0


def score_toxicity(df: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3, else 0).

    Null and empty texts score 0.  Rows with a null or repeated key are scored like all
    others; other columns are left out.
    """

    def apply(keys, texts):
        scores = [model.score(t) for t in texts]
        return keys, scores, [int(s >= SCORE_CUT) for s in scores]

    kind = df.schema[key].dataType.simpleString()
    return map_columns(
        df.select(key, whole_text(text).alias("text")), lambda: apply, f"`{key}` {kind}, score double, predicted int"
    )
