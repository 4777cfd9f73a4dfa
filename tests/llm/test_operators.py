"""Corpus operators on small invented texts, against libraries and brute force.

All texts here, the insults among them, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ratingflow.llm import (
    exact_dedup,
    language_id,
    main_text,
    mixing,
    near_dedup,
    pieces,
    quality,
    token_counts,
    toxicity,
    warc,
)
from ratingflow.llm.common import Memory

BITS = ["  ", "\n", " ", "\t", "a", "the", "The", "ing", "é", "😀", "▁", "12", "0", "<s>", "'re", "'", "日", "\x00", "ß", "　"]
SCHEMA = "doc_id long, text string, lang string, source string, row string"


def jumble(rng: random.Random, bits: list[str], most: int) -> str:
    return "".join(rng.choices(bits, k=rng.randint(0, most)))


def prose(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, empty and long texts, copies, repeated rows, and a column named like one the operators use."""
    rng = random.Random(1)
    long, one, two = prose(rng, 9000), prose(rng, 120), prose(rng, 60)
    edited = one.split()
    edited[50] = "changed"
    texts = [None, "", long, long, one, one, " ".join(edited), two, "!!! ...", "solo", None, two + " x"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, "x") for i, t in enumerate(texts)]
    rows += [rows[4], (None, one, None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


def test_piece_encoding_equals_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ours, theirs, rng = pieces.load_model(path), SentencePieceProcessor(model_file=path), random.Random(2)
    for _ in range(5000):
        text = jumble(rng, BITS, 14)
        ids = theirs.encode(text)
        assert ours.encode(text) == ids and ours.decode(ids) == theirs.decode(ids)


def test_token_counts_of_all_prefixes_equal_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ours, theirs, rng = token_counts.load_counter(path), Tokenizer.from_file(path), random.Random(3)
    for _ in range(1500):
        text = jumble(rng, [*BITS, "<|endoftext|>"], 9)
        want = [len(theirs.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert ours.prefix_counts(text) == want and ours.count(text) == want[-1]
        cut = ours.cut(text, 3)
        assert want[len(cut)] <= 3 and all(n > 3 for n in want[len(cut) + 1 :])


@pytest.mark.parametrize("fingerprint", [F.xxhash64, lambda chunk: F.length(chunk) % 7])
def test_exact_copies(spark, odd_documents, fingerprint):
    """Also with a fingerprint so poor that different chunks share it."""
    found = exact_dedup.find_copies(odd_documents, fingerprint).collect()
    groups = defaultdict(list)
    for r in odd_documents.collect():
        groups[hashlib.sha256((r.text or "").encode()).hexdigest()].append(-1 if r.doc_id is None else r.doc_id)
    assert Counter(r.text_sha256 for r in found) == {k: len(v) for k, v in groups.items()}
    for r in found:
        ids = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max(ids), len(ids))
    assert sum(r.kept for r in found) == len(groups)


def test_dropping_copies_keeps_columns(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, "", "One two", "one TWO"]
    for _ in range(12):
        words = prose(rng, rng.randint(30, 200)).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append(set(zip(w, w[1:], w[2:], strict=False)) if len(w) > 2 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_dedup.near_copies(df, 3, 85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_groups_that_one_link_joins(spark):
    """Two groups share a bucket, and of all pairs across only one is similar enough."""
    core, left, right = ([f"{name}{i}" for i in range(n)] for name, n in (("core", 80), ("left", 10), ("right", 10)))
    texts = [[*core, *side, f"own{i}"] for i, side in enumerate([left, right] * 150)]
    texts[151], texts[202] = [*core, *right[:4]], [*core, *left[:4]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id long, text string")
    buckets = df.select(F.lit(1).cast("long").alias("key"), "id")
    got = near_dedup._components(df, buckets, 1, 85).collect()
    assert {r.id: r.component for r in got} == dict.fromkeys(range(len(texts)), 0)


def test_near_copies_of_odd_rows(spark, odd_documents):
    found = near_dedup.near_copies(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)
    assert {r.doc_id: r.component_id for r in found if r.doc_id in (0, 3, 5, 6, 9)} == {0: 0, 3: 2, 5: 4, 6: 4, 9: 9}
    assert near_dedup.near_copies(odd_documents.limit(0)).count() == 0
    texts = [(7, "a b c d e f"), (7, "g h i j k l"), (3, "a b c d e f"), (5, "g h i j k l")]
    twice = near_dedup.near_copies(odd_documents.sparkSession.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in twice) == [(3, 3), (5, 5), (7, 3), (7, 3)]


def test_mix_meets_targets(spark, odd_documents):
    rng = random.Random(6)
    rows = [(i, prose(rng, rng.randint(0, 80)), "", None if i % 5 == 0 else f"s{i % 5 // 2}", "") for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    got = mixing.plan_mix(docs, block_words=500).collect()
    size = Counter()
    for _, text, _, source, _ in rows:
        size[source] += len(text.split())
    order = sorted((s for s in size if s is not None)) + [None]
    weights = {s: mixing.WEIGHTS[k % 3] for k, s in enumerate(order)}
    target, capped = {}, set()
    while True:  # reshare what is over the cap until none is
        rest = 1.5 * sum(size.values()) - sum(2 * size[s] for s in capped)
        level = rest / sum(weights[s] for s in order if s not in capped)
        target = {s: 2 * size[s] if s in capped else level * weights[s] for s in order}
        over = {s for s in order if target[s] > 2 * size[s]}
        if not over:
            break
        capped |= over
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(target[r.source]) and r.source_size == size[r.source]
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(abs(taken[s] - target[s]) <= 40 for s in order)
    assert sorted(got) == sorted(mixing.plan_mix(docs, block_words=500).collect())
    assert mixing.plan_mix(odd_documents).count() == odd_documents.count()
    assert mixing.plan_mix(odd_documents.limit(0)).count() == 0


def test_mixed_documents_follow_the_plan(spark, odd_documents, monkeypatch):
    """Texts meet their shards by their place in the random order: none is lost or taken too often."""
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 20)  # blocks must grow, and shards be spread over tasks
    rng = random.Random(16)
    rows = [(i, prose(rng, rng.randint(0, 60)), "", None if i % 5 == 0 else f"s{i % 5 // 2}", "") for i in range(600)]
    docs = spark.createDataFrame(rows + rows[:40], SCHEMA)  # repeated rows tie in the order
    for df in (docs, odd_documents, odd_documents.limit(0)):
        plan = Counter()
        for r in mixing.plan_mix(df, block_words=100).collect():
            plan[r.doc_id, r.source] += len(r.shards)
        mixed = mixing.mix(df, block_words=100)
        assert mixed.columns == df.columns
        assert Counter((r.doc_id, r.source) for r in mixed.collect()) == +plan


def test_mixing_a_stored_table_stores_no_second_copy(spark, tmp_path, monkeypatch):
    """Rows are told apart by their place in the files, also repeated ones."""
    import corpus_pipeline

    rng = random.Random(12)
    rows = [(i, prose(rng, 20), "", f"s{i % 3}", "") for i in range(200)]
    spark.createDataFrame(rows + rows[:30], SCHEMA).repartition(5).write.parquet(str(tmp_path / "docs"))
    docs, kept, stored = spark.read.parquet(str(tmp_path / "docs")), [], mixing.stored
    monkeypatch.setattr(mixing, "stored", lambda df, label: kept.append(df.schema.simpleString()) or stored(df, label))
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    plan = Counter()
    for r in mixing.plan_mix(docs).collect():
        plan[r.doc_id] += len(r.shards)
    assert Counter(r.doc_id for r in mixed.collect()) == +plan
    assert kept and not any("text:" in columns for columns in kept)


def test_rows_stay_the_same_when_scans_differ(spark, tmp_path):
    """Scans cut into other parts number the rows differently."""
    rng = random.Random(11)
    rows = [(i, prose(rng, 20) if i % 3 else "copy", "", "s", "") for i in range(300)]
    spark.createDataFrame(rows, SCHEMA).repartition(12).write.parquet(str(tmp_path / "docs"))
    docs, size = spark.read.parquet(str(tmp_path / "docs")), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    plan = {r.doc_id: r.taken for r in mixing.plan_mix(docs).collect()}
    kept, mixed = exact_dedup.drop_copies(docs), mixing.mix(docs)
    try:
        spark.conf.set(size, "2k")
        assert kept.select("text").distinct().count() == kept.count() == 201
        assert {r.doc_id: r.taken for r in mixing.plan_mix(docs.repartition(5)).collect()} == plan
        assert {r.doc_id for r in mixed.collect()} == {i for i, n in plan.items() if n}
    finally:
        spark.conf.set(size, before)


def test_quality_counts_and_verdicts(spark, odd_documents):
    rng = random.Random(7)
    good = [prose(rng, 150) for _ in range(60)]
    loud = [" ".join(w.upper() + "!!" for w in prose(rng, 100).split()) for _ in range(6)]
    repeated = [prose(rng, 12) + "\n" + "\n".join([prose(rng, 30)] * 3) for _ in range(4)]
    texts = [*good, *loud, *repeated, "", "a b c"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.judge(df).collect():
        words = texts[r.doc_id].split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.kept == (r.doc_id < 60)
    assert quality.judge(odd_documents).count() == odd_documents.count()
    assert quality.judge(odd_documents.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><div class="cookie-notice">We use cookies, fine.</div>
<div class="menu"><a href=x>Home</a></div><div class="post"><h2>Title &amp; more</h2><p>One,  two.
<p>Three&nbsp;four, five. And <a href=1>six</a>.<ul><li>a<li>b</ul></div>
<div class="comments"><p>Great post! I liked, it, a lot.</p></div><form><p>Sign up, now.</p></form></body></html>"""


def test_main_text(spark):
    want = "Title & more\nOne, two.\nThree four, five. And six.\na\nb"
    assert main_text.extract(PAGE) == want
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (None, "v", "<p>x < y")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_pages(pages).collect()}
    assert got == {1: (want, len(want)), 2: ("", 0), None: ("x < y", 5)}


STORY = [f"Sentence {i} of the story, which is long enough, says something new, and ends here." for i in range(6)]
STORY_HTML = "".join(f"<p>{t}</p>" for t in STORY)


def test_story_outside_article_elements():
    teasers = "<article><h3>Other</h3></article><article><h3>More</h3></article>"
    assert main_text.extract(f"<body><main>{STORY_HTML}</main>{teasers}</body>").split("\n") == STORY
    assert main_text.extract(f"<body><div>{STORY_HTML}</div><div>{teasers}</div></body>").split("\n") == STORY


def test_layout_words_drop_no_story():
    for start, end in (('<article class="post has-sidebar">', "</article>"), ('<div class="content no-sidebar">', "</div>")):
        page = f'<body>{start}<h2 id="related-work">Related work</h2>{STORY_HTML}{end}<div class="ad">Buy, now.</div></body>'
        assert main_text.extract(page).split("\n") == ["Related work", *STORY]


def test_linked_text_in_a_story():
    linked = "<p>See <a href=x>a long title of another text</a>.</p><ul><li><a href=y>Source</a></ul>"
    menu = "<ul class=top><li><a href=z>Home</a></ul>"
    got = main_text.extract(f"<body><div>{menu}{STORY_HTML}{linked}{STORY_HTML}</div></body>").split("\n")
    assert got == [*STORY, "See a long title of another text.", "Source", *STORY]


def test_language_of_held_out_texts(spark, odd_documents):
    rng = random.Random(8)
    rows = [(i, prose(rng, 40, "abcdeilo" if i % 2 else "abdgknuw"), "xy"[i % 2]) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(df.where("doc_id < 100"))
    got = language_id.identify(df.where("doc_id >= 100"), model).collect()
    assert sum(r.lang_pred == "xy"[r.doc_id % 2] for r in got) >= 98
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(odd_documents, model).collect()}
    assert odd[0] == odd[1] == odd[8] == ("und", 0.0)
    assert language_id.fit(df.limit(0)).predict(["abc"]) == (["und"], [0.0])


def test_languages_are_predicted_once(spark, odd_documents, tmp_path):
    """Filtering on the prediction adds no second Python step, and columns with the same names stay."""
    import corpus_pipeline

    odd_documents.withColumn("language", F.lit("mine")).withColumn("score", F.lit(7)).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    found = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("MapInArrow|ArrowEvalPython", plan)) == 1
    assert found.columns == docs.columns and {(r.language, r.score) for r in found.collect()} == {("mine", 7)}


def test_memory_is_bounded_in_bytes():
    seen = []
    memory = Memory(lambda k: seen.append(k) or k * 2, 10_000, lambda key, value: len(key))
    for k in range(3000):
        assert memory[f"{k:09}"] == f"{k:09}" * 2 and memory["often"] == "oftenoften"
        assert sum(map(len, {**memory.older, **memory})) <= 20_000
    assert seen.count("often") == 1 and len(memory) > 1
    assert memory["x" * 11] and "x" * 11 not in memory


@pytest.mark.parametrize("split", [97, 1 << 20])
def test_archives_read_back_from_any_ranges(spark, tmp_path, split):
    rng = random.Random(9)
    htmls = [None, "", "a", "a", *(prose(rng, 50) + "\x1f\x8b\x08" for _ in range(20)), "é" * 5000, "a"]
    pages = spark.createDataFrame([(i, f"u{i}", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    files = warc.write_archives(warc.plan_records(pages), str(tmp_path))
    got = {r.page_id: r for r in warc.read_archives(files, split).collect()}
    assert sorted(got) == list(range(len(htmls)))
    for i, html in enumerate(htmls):
        first = next(k for k, h in enumerate(htmls) if (h or "") == (html or ""))
        body = (html or "").encode()
        assert got[i].payload_bytes == len(body)
        assert got[i].refers_to == (None if first == i else first)
        assert got[i].payload == (body if first == i else None)


def test_toxicity_is_learned(spark):
    rng = random.Random(10)
    texts = [prose(rng, 60) + (f" zorkhead {prose(rng, 9)} zorkheads" if i % 4 == 0 else "") for i in range(400)]
    sample = spark.createDataFrame([(t, int(i % 4 == 0)) for i, t in enumerate(texts)], "text string, toxic int")
    model = toxicity.fit(sample)
    assert len(model.weights) == 1 and next(iter(model.weights)).startswith("zork")
    assert model.score("you z0rkhead and zоrkhead") >= 0.3 > model.score(prose(rng, 50))
    model.harmless = ("zorkhead lamp",)
    model._automaton = None
    assert model.score("a zorkhead lamp") == model.score("") == 0
    assert toxicity.fit(sample.where("toxic = 0")).score("zorkhead") == 0


def test_pipeline_keeps_clean_documents(spark, odd_documents, tmp_path):
    import corpus_pipeline

    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "ids", "decoded"] and encoded.count() > 0
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_pages_of_unusual_form():
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>"
    controls = "<input name='q'><select><option>All</option></select><button>Search</button>"
    form = f"<body><form id='page'><nav>{menu}</nav><div>{STORY_HTML}</div>{controls}</form></body>"
    assert main_text.extract(form).split("\n") == STORY
    assert main_text.extract(f"<body><nav>{menu}<article>{STORY_HTML}</article></body>").split("\n") == STORY
    script = "<p>One part, <script>let a = '<p>';</script>and <button><i>Like</i></button>the rest.</p>"
    got = main_text.extract(f"<article>{STORY_HTML}{script}</article>").split("\n")
    assert got == [*STORY, "One part, and the rest."]


def test_deeply_nested_page():
    start = time.perf_counter()
    assert main_text.extract("<div>" * 20_000 + STORY_HTML).split("\n") == STORY
    assert time.perf_counter() - start < 10  # seconds; time that grew with the square of the depth would take minutes
