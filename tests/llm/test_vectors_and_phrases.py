"""Near copies and whitening of embeddings, and phrases, against brute force on small invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ratingflow.llm import collocations, embedding_dedup, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def grouped_vectors(seed: int, groups: int, copies: int, size: int = 24) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.standard_normal(size)
        for _ in range(copies):
            noise = rng.standard_normal(size) * rng.choice([0.05, 0.25, 0.4])
            rows.append([(centre + noise).astype(np.float32).tolist(), g % 2])
    order = rng.permutation(len(rows))
    return [(int(i), *rows[i], "x") for i in order]


def brute_links(rows: list[tuple], limit: float) -> dict:
    ids = [r[0] for r in rows]
    units = [None if not r[1] or r[2] is None or None in r[1] or not np.isfinite(r[1]).all() or not any(r[1]) else
             np.array(r[1], float) / np.linalg.norm(r[1]) for r in rows]
    linked = [[j for j, v in enumerate(units) if j != i and u is not None and v is not None and u.size == v.size
               and rows[i][2] == rows[j][2] and u @ v >= limit] for i, u in enumerate(units)]
    root = list(ids)
    for _ in rows:
        root = [min([root[i], *(root[j] for j in linked[i])]) for i in range(len(rows))]
    return {i: (len(n), r, i == r) for i, n, r in zip(ids, linked, root, strict=True)}


@pytest.mark.parametrize("part", [16_384, 40])
def test_embedding_links_equal_brute_force(spark, part):
    """Also with cells so small that labels are cut into many and crowded ones into parts."""
    rows = grouped_vectors(1, 12, 30)
    copy = rows[0][1]
    rows += [(900, copy, rows[0][2], ""), (901, copy, None, ""), (902, None, 1, ""), (903, [0.0] * 24, 1, ""),
             (904, [math.nan] + copy[1:], 0, ""), (905, [None] + copy[1:], 0, ""), (906, copy[:3], 0, ""), (907, [], 0, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in embedding_dedup.near_copies(df, 0.93, part).collect()}
    want = brute_links(rows, 0.93)
    assert got.keys() == want.keys() and sum(w[0] for w in want.values()) > 500
    if part > len(rows):
        assert got == want
    else:
        assert sum(g[0] for g in got.values()) >= 0.98 * sum(w[0] for w in want.values())
        assert all(got[i][0] <= want[i][0] for i in want)


def test_embedding_rows_without_ids(spark):
    df = spark.createDataFrame([(None, [1.0, 0.0], 1, ""), (4, [1.0, 0.0], 1, ""), (4, [1.0, 0.0], 1, "")], SCHEMA)
    got = sorted(map(tuple, embedding_dedup.near_copies(df).collect()), key=str)
    assert got == [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)]
    assert embedding_dedup.near_copies(df.limit(0)).count() == 0


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(3)
    a = embedding_dedup.unit(rng.standard_normal((4000, 64)))
    b = embedding_dedup.unit(a + 0.05 * rng.standard_normal(a.shape))
    codes, factors = embedding_dedup.encode(b)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    estimates = ((a @ embedding_dedup.rotation(64, 0)) * signs).sum(axis=1) / 8 / factors
    cosines = (a * b).sum(axis=1)
    assert abs((estimates - cosines).mean()) < 0.003
    assert (estimates >= [embedding_dedup.open_below(f, 64, c) for f, c in zip(factors, cosines, strict=True)]).all()


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    data = rng.standard_normal((600, 30)) @ np.diag(np.linspace(1.3, 0.8, 30)) / 4 + 0.1
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(data.astype(np.float32))]
    odd = [(700, rows[0][1], 0, ""), (None, rows[1][1], 0, ""), (701, None, 0, ""), (702, [math.inf] * 30, 0, ""), (703, [1.0], 0, "")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    x = np.unique(np.floor(256 * data.astype(np.float32).astype(float)), axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 602 * 4 and {r.n for r in got} == {600}
    assert max(r.identity_error for r in got) < 1e-9
    sums = [int(s) for s in x.sum(axis=0)]
    signs = {}
    for r in got:
        if r.vec_id is None or r.vec_id >= 600:
            continue
        own = np.floor(256 * np.array(rows[r.vec_id][1]))
        want = (own - x.mean(axis=0)) @ vectors[:, -r.component] / math.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, math.copysign(1, want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.deviation == sum((600 * int(a) - s) ** 2 for a, s in zip(own, sums, strict=True))


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], 0, "") for i in range(5)], SCHEMA)
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [i / 8, 0.25], 0, "") for i in range(5)], SCHEMA)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def brute_phrases(rows: list[tuple], longest: int, least: int, best: int) -> list[tuple]:
    found, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts = found.setdefault(lang, Counter())
            counts.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                 if j - i < len(q) and often[q[i:j]] <= b}
        rows = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("chunk", [8 << 20, 500])
def test_phrases_equal_brute_force(spark, monkeypatch, chunk):
    rng = random.Random(5)
    bits = ["a", "A", "New York", "new york city", "é", "É", "日本", "x", ".", ",\n", "\t", "  ", "\x1c", "\xa0", "b c d e f"]
    rows = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choices(bits, k=rng.randint(0, 40)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("de", "x " * 2000)]
    monkeypatch.setattr(collocations, "CHUNK", chunk)
    df = spark.createDataFrame([(*r, "n") for r in rows], "lang string, text string, phrase string")
    got = collocations.collocations(df, least=8, best=60)
    assert sorted(map(tuple, got.collect())) == brute_phrases(rows, 5, 8, 60)
    assert collocations.collocations(df.limit(0)).count() == 0
