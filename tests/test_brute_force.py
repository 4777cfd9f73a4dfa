"""Queries without check SQL, checked against plain-Python computations on the
odd-rows tables (nulls, repeats, repeated keys, mixed scripts)."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
from collections import defaultdict, namedtuple

import pytest

from ratingflow import jobs
from ratingflow.operators import cleaning
from tests.conftest import duck, rows

EPOCH = dt.datetime(1970, 1, 1)


def _records(con, sql):
    cur = con.execute(sql)
    Row = namedtuple("Row", [d[0] for d in cur.description])
    return [Row(*r) for r in cur.fetchall()]


@pytest.fixture(scope="module")
def raw(odd):
    con = duck(odd)
    return {t: _records(con, f"SELECT * FROM {t}") for t in ["movies", "ratings", "tags", "links", "csv_lines"]}


@pytest.fixture(scope="module")
def clean(odd):
    con = duck(odd)
    return {
        "ratings": _records(con, cleaning.CLEAN_RATINGS_SQL),
        "movies": _records(con, cleaning.CLEAN_MOVIES_SQL),
        "links": _records(con, cleaning.CLEAN_LINKS_SQL),
    }


def _val(v):
    return v


def python_clean_tags(raw_tags) -> list[tuple]:
    seen = set()
    out = []
    for r in raw_tags:
        key = tuple(_val(x) for x in r)
        if key in seen:
            continue
        seen.add(key)
        u, m, tag, ts = key
        if u is None or m is None or tag is None or ts is None:
            continue
        if tag.strip(" ") == "":
            continue
        t = EPOCH + dt.timedelta(seconds=int(ts))
        out.append((int(u), int(m), tag, int(ts), tag.strip(" ").lower(), t, t.year))
    return out


@pytest.fixture(scope="module")
def ptags(raw):
    return python_clean_tags(raw["tags"])


def test_clean_tags(spark, odd, ptags):
    assert rows(jobs.clean_tags(spark, odd).collect()) == rows(ptags)


def test_tag_counts(spark, odd, ptags):
    acc = defaultdict(lambda: [0, set(), set()])
    for u, m, _tag, _ts, tc, _t, _y in ptags:
        a = acc[tc]
        a[0] += 1
        a[1].add(u)
        a[2].add(m)
    want = [(k, a[0], len(a[1]), len(a[2])) for k, a in acc.items()]
    assert rows(jobs.tag_counts(spark, odd).collect()) == rows(want)


def test_top_tags_per_movie(spark, odd, ptags):
    users = defaultdict(set)
    for u, m, _tag, _ts, tc, _t, _y in ptags:
        users[(m, tc)].add(u)
    per_movie = defaultdict(list)
    for (m, tc), us in users.items():
        per_movie[m].append((-len(us), tc))
    want = []
    for m, lst in per_movie.items():
        for i, (neg, tc) in enumerate(sorted(lst)[:3], 1):
            want.append((m, i, tc, -neg))
    assert rows(jobs.top_tags_per_movie(spark, odd).collect()) == rows(want)


def test_tag_variants(spark, odd, ptags):
    spell = defaultdict(set)
    for _u, _m, tag, _ts, tc, _t, _y in ptags:
        spell[tc].add(tag)
    want = [(tc, len(s), tuple(sorted(s))) for tc, s in spell.items() if len(s) >= 2]
    got = [(r.tag_clean, r.variant_count, tuple(r.variants)) for r in jobs.tag_variants(spark, odd).collect()]
    assert rows(got) == rows(want)


def test_tags_per_year(spark, odd, ptags):
    acc = defaultdict(lambda: [0, set(), set()])
    for u, _m, _tag, _ts, tc, _t, y in ptags:
        acc[y][0] += 1
        acc[y][1].add(tc)
        acc[y][2].add(u)
    want = [(y, a[0], len(a[1]), len(a[2])) for y, a in acc.items()]
    assert rows(jobs.tags_per_year(spark, odd).collect()) == rows(want)


def test_movie_tag_summary(spark, odd, ptags, clean):
    titles = {r.movie_id: r.title for r in clean["movies"]}
    acc = defaultdict(lambda: [0, set(), set()])
    for u, m, _tag, _ts, tc, _t, _y in ptags:
        acc[m][0] += 1
        acc[m][1].add(tc)
        acc[m][2].add(u)
    want = [(m, titles[m], a[0], len(a[1]), len(a[2])) for m, a in acc.items() if m in titles]
    assert rows(jobs.movie_tag_summary(spark, odd).collect()) == rows(want)


def test_tags_with_ratings(spark, odd, ptags, clean):
    latest = {}
    for r in clean["ratings"]:
        k = (r.user_id, r.movie_id)
        if k not in latest or r.ts > latest[k][0]:
            latest[k] = (r.ts, r.rating)
    pairs = defaultdict(set)
    for u, m, _tag, _ts, tc, _t, _y in ptags:
        pairs[tc].add((u, m))
    want = []
    for tc, ps in pairs.items():
        rated = [latest[p][1] for p in ps if p in latest]
        want.append((tc, len(ps), len(rated), sum(rated) / len(rated) if rated else None))
    assert rows(jobs.tags_with_ratings(spark, odd).collect()) == rows(want)


def test_links_coverage(spark, odd, clean):
    m, lk = {r.movie_id for r in clean["movies"]}, {r.movie_id for r in clean["links"]}
    want = [(i, "no_link") for i in m - lk] + [(i, "no_movie") for i in lk - m]
    assert rows(jobs.links_coverage(spark, odd).collect()) == rows(want)


def test_rerated_pairs(spark, odd, clean):
    g = defaultdict(list)
    for r in clean["ratings"]:
        g[(r.user_id, r.movie_id)].append((r.ts, r.rating))
    want = []
    for (u, m), lst in g.items():
        if len(lst) >= 2:
            lst.sort()
            want.append((u, m, len(lst), lst[0][0], lst[-1][0], lst[0][1], lst[-1][1]))
    assert rows(jobs.rerated_pairs(spark, odd).collect()) == rows(want)


def test_ratings_unknown_movies(spark, odd, clean):
    known = {r.movie_id for r in clean["movies"]}
    g = defaultdict(list)
    for r in clean["ratings"]:
        if r.movie_id not in known:
            g[r.movie_id].append((r.user_id, r.ts))
    want = [(m, len(v), len({u for u, _ in v}), min(t for _, t in v), max(t for _, t in v)) for m, v in g.items()]
    assert rows(jobs.ratings_unknown_movies(spark, odd).collect()) == rows(want)


def test_raw_counts_and_audit(spark, odd, raw, clean, ptags):
    counts = {r.table_name: r.row_count for r in jobs.raw_table_counts(spark, odd).collect()}
    assert counts == {t: len(raw[t]) for t in ["movies", "ratings", "tags", "links"]}
    audit = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.cleaning_audit(spark, odd).collect()}
    assert audit == {
        "movies": (len(raw["movies"]), len(clean["movies"])),
        "ratings": (len(raw["ratings"]), len(clean["ratings"])),
        "tags": (len(raw["tags"]), len(ptags)),
        "links": (len(raw["links"]), len(clean["links"])),
    }


def test_late_rating_audit(spark, odd):
    sql = """
    WITH pos AS (SELECT file_row_number AS row_position, user_id, movie_id, ts
                 FROM read_parquet('{p}', file_row_number = true)),
    prior AS (SELECT *, max(ts) OVER (ORDER BY row_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
              FROM pos)
    SELECT row_position, user_id, movie_id, ts, pm - ts FROM prior WHERE ts IS NOT NULL AND pm - ts > 604800
    """.format(p=f"{odd}/ratings.parquet")
    import duckdb

    want = duckdb.connect().execute(sql).fetchall()
    assert len(want) > 0
    assert rows(jobs.late_rating_audit(spark, odd).collect()) == rows(want)


# ---------------------------------------------------------------- uploaded CSV lines

def _fields(text: str) -> list[tuple[str, bool]]:
    """Split one line by the upload rules, returning (value, was_quoted) pairs."""
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    if j + 1 == n or text[j + 1] == ",":
                        closed = True
                        j += 1
                        break
                    buf.append('"')
                    j += 1
                    continue
                buf.append(text[j])
                j += 1
            if not closed:
                # unterminated: rest of the line after the opening quote, "" unescaped
                out.append((text[i + 1:].replace('""', '"'), True))
                return out
            out.append(("".join(buf), True))
            i = j
        else:
            k = text.find(",", i)
            if k < 0:
                out.append((text[i:], False))
                return out
            out.append((text[i:k], False))
            i = k
        if i >= n:
            return out
        i += 1  # skip the comma
        if i == n:
            out.append(("", False))
            return out


def _int(v, plus=False):
    return int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+" if plus else r"-?[0-9]+", v) else None


def _num(v):
    if v == "NaN":
        return float("nan")
    return float(v) if v is not None and re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", v) else None


def _lines(raw, marker):
    for r in raw["csv_lines"]:
        if marker not in r.file:
            continue
        t = r.text[:-1] if r.text.endswith("\r") else r.text
        if r.line_no == 1 or t == "":
            continue
        yield r, t, _fields(t)


def test_field_splitter_agrees_with_csv_module_on_closed_quotes():
    for line in ['a,"b,c",d', '"say ""hi"", ok",5', ",,", '"",x', "plain"]:
        assert [v for v, _ in _fields(line)] == next(csv.reader([line]))


def test_csv_ratings_typed_scan(spark, odd, raw):
    want = []
    for r, _t, f in _lines(raw, "/ratings-"):
        v = [x for x, _ in f] + [None] * 4
        want.append((r.file, r.line_no, _int(v[0]), _int(v[1]), _num(v[2]), _int(v[3])))
    assert rows(jobs.csv_ratings_typed_scan(spark, odd).collect()) == rows(want)


def test_csv_movies_typed_scan(spark, odd, raw):
    want = []
    for r, _t, f in _lines(raw, "/movies-"):
        f = f + [(None, False)] * 3
        text = [None if (v == "" and not q) else v for v, q in f]
        want.append((r.file, r.line_no, _int(f[0][0], plus=True), text[1], text[2]))
    assert rows(jobs.csv_movies_typed_scan(spark, odd).collect()) == rows(want)


def test_csv_upload_quarantine(spark, odd, raw):
    want = []
    for marker, count in (("/ratings-", 4), ("/movies-", 3)):
        for r, _t, f in _lines(raw, marker):
            vals = [v for v, _ in f]
            if len(vals) != count:
                want.append((r.file, r.line_no, r.text, "field_count"))
                continue
            if marker == "/ratings-":
                nums = [_int(vals[0]), _int(vals[1]), _num(vals[2]), _int(vals[3])]
            else:
                nums = [_int(vals[0], plus=True)]
            bad_num = any(x is None or (isinstance(x, float) and math.isnan(x)) for x in nums)
            if bad_num or any(v == "" for v in vals):
                want.append((r.file, r.line_no, r.text, "bad_value"))
    assert len(want) > 0
    assert rows(jobs.csv_upload_quarantine(spark, odd).collect()) == rows(want)


def _upload_key(r):
    m = re.search(r"(?:^|/)(\d{4}-\d{2}-\d{2})/", r.file)
    return (m.group(1) if m else "", r.file, r.line_no)


def test_movie_catalog_upsert(spark, odd, raw, clean):
    best = {}
    for r, _t, f in _lines(raw, "/movies-"):
        f = f + [(None, False)] * 3
        text = [None if (v == "" and not q) else v for v, q in f]
        mid = _int(f[0][0], plus=True)
        if mid is None or text[1] is None or text[2] is None:
            continue
        k = _upload_key(r)
        if mid not in best or k > best[mid][0]:
            best[mid] = (k, text[1], text[2])
    cat = {r.movie_id: (r.title, r.genres) for r in clean["movies"]}
    want = [(m, b[1], b[2], "upload") for m, b in best.items()]
    want += [(m, t, g, "catalog") for m, (t, g) in cat.items() if m not in best]
    assert rows(jobs.movie_catalog_upsert(spark, odd).collect()) == rows(want)


def test_ratings_upsert_from_uploads(spark, odd, raw, clean):
    best = {}
    for r, _t, f in _lines(raw, "/ratings-"):
        v = [x for x, _ in f] + [None] * 4
        u, m, rt, ts = _int(v[0]), _int(v[1]), _num(v[2]), _int(v[3])
        if None in (u, m, rt, ts) or math.isnan(rt) or not 0.5 <= rt <= 5.0:
            continue
        k = _upload_key(r)
        if (u, m, ts) not in best or k > best[(u, m, ts)][0]:
            best[(u, m, ts)] = (k, rt)
    table = {}
    for r in clean["ratings"]:
        table[(r.user_id, r.movie_id, r.ts)] = (r.rating, "silver")
    for key, (_k, rt) in best.items():
        table[key] = (rt, "upload")
    want = []
    for (u, m, ts), (rt, src) in table.items():
        d = (EPOCH + dt.timedelta(seconds=int(ts))).date()
        want.append((u, m, rt, ts, d, d.year, src))
    assert rows(jobs.ratings_upsert_from_uploads(spark, odd).collect()) == rows(want)


def test_late_rating_audit_over_a_multi_file_table(spark, odd):
    import os

    import pyarrow.parquet as pq

    from ratingflow.sources.storage import fresh_dir

    # The same rows stored as four files, named in arrival order.
    root = fresh_dir(spark, "test-multifile")
    folder = os.path.join(root, "ratings.parquet")
    os.makedirs(folder)
    table = pq.read_table(f"{odd}/ratings.parquet")
    size = -(-table.num_rows // 4)
    for i in range(4):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:05d}.parquet"))
    single = rows(jobs.late_rating_audit(spark, odd).collect())
    assert rows(jobs.late_rating_audit(spark, root).collect()) == single
