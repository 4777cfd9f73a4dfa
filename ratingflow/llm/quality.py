"""Document quality by weak supervision.

Simple rules vote that a text is good or bad, or abstain.  How far each rule can be
trusted is estimated by expectation-maximisation from the rules' agreement alone, without
labels, and a text stays if it is probably good: one unreliable rule can't reject it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import WORD, stored, whole_text

WINDOW = 8  # words in a window that counts as repeated
GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``measure`` exceeds ``bad``, good up to ``good``, and abstains in between or on null."""

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        value = F.expr(self.measure)
        return F.when(value > self.bad, BAD).when(value <= self.good, GOOD).otherwise(ABSTAIN).alias(self.name)


#: Every fault is seen by two rules that look at it differently: their agreement shows how far to trust them.
RULES = (
    Rule("symbols", "n_symbols / nullif(n_words, 0)", good=0.05, bad=0.2),
    Rule("letters", "1 - n_letters / nullif(word_chars, 0)", good=0.12, bad=0.22),
    Rule("shouting", "n_exclamations / nullif(n_words, 0)", good=0.05, bad=0.25),
    Rule("capitals", "n_capitals / nullif(word_chars, 0)", good=0.12, bad=0.4),
    Rule("repeats", "n_repeat_words / nullif(n_words, 0)", good=0.1, bad=0.3),
    Rule("stutter", "n_stutters / nullif(n_words, 0)", good=0.02, bad=0.15),
    Rule("lines", "n_dup_lines / nullif(n_lines, 0)", good=0.1, bad=0.3),
)


def measure(df: DataFrame) -> DataFrame:
    """Counts per row of ``df``, over the whole text; a null text has none.

    ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_exclamations``,
    ``n_capitals``, ``n_letters``, ``n_stutters`` (words equal to the one before), ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and
    ``n_repeat_words``: words in windows of eight that occur twice or more in the text.
    """
    text = df.select("doc_id", whole_text().alias("text"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    parts = text.select(
        "doc_id",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count("!").alias("n_exclamations"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"\p{L}").alias("n_letters"),
    )
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_exclamations", "n_capitals", "n_letters"]
    counts += ["n_stutters", "n_lines", "n_dup_lines"]
    n_words, n_lines = F.size("words").cast("long"), F.size("lines").cast("long")
    windows = F.expr(f"transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW})))")
    hashed = parts.select(
        "*",
        n_words.alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, word: n + F.length(word)).alias("word_chars"),
        F.size(F.expr("filter(words, (word, k) -> word = get(words, k - 1))")).cast("long").alias("n_stutters"),
        n_lines.alias("n_lines"),
        (n_lines - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, windows).alias("windows"),
    )
    # Most texts repeat no window, so only the others sort theirs to find where equal ones start.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    ordered = hashed.select(*counts, F.when(repeats, placed).alias("ordered"))
    equal = "get(ordered, k - 1).window <=> x.window OR get(ordered, k + 1).window <=> x.window"
    starts = ordered.select(
        *counts, F.expr(f"array_sort(transform(filter(ordered, (x, k) -> {equal}), x -> x.at))").alias("starts")
    )
    covered = F.expr(
        f"aggregate(starts, named_struct('last', -{WINDOW}, 'n', 0L), "
        f"(s, at) -> named_struct('last', at, 'n', s.n + least({WINDOW}, at - s.last)), s -> s.n)"
    )
    return starts.select(*counts, F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


@dataclass(frozen=True)
class VoteModel:
    """Share of bad texts, and per rule how often it votes bad (if it votes) on good and on bad texts."""

    bad: float
    rates: dict[str, tuple[float, float]]

    def good_probability(self) -> Column:
        """Probability that the text behind a row of votes is good."""

        def evidence(rule: str, on_good: float, on_bad: float) -> Column:
            vote = F.col(rule)
            return (
                F.when(vote == BAD, F.log(F.lit(on_good / on_bad)))
                .when(vote == GOOD, F.log(F.lit((1 - on_good) / (1 - on_bad))))
                .otherwise(0.0)
            )

        odds = reduce(add, (evidence(r, *p) for r, p in self.rates.items()), F.log(F.lit((1 - self.bad) / self.bad)))
        return 1 / (1 + F.exp(-odds))


def fit_votes(votes: DataFrame, rules: Sequence[str], rounds: int = 20) -> VoteModel:
    """Estimate a ``VoteModel`` from all rows of votes.

    Rows are first counted by their pattern of votes, of which there are 3 to the power of
    the number of rules at most; every round of expectation-maximisation is an aggregate
    over these.  It starts from texts being bad if any rule says so.
    """
    patterns = stored(votes.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    any_bad = reduce(lambda a, b: a | b, (F.col(r) == BAD for r in rules))
    good = F.when(any_bad, 0.1).otherwise(0.95)
    model = VoteModel(0.5, {})
    for _ in range(rounds):
        weighed = patterns.select("*", (F.col("n") * good).alias("good"), (F.col("n") * (1 - good)).alias("bad"))
        sums = weighed.agg(
            *[F.sum(c).alias(c) for c in ("good", "bad")],
            *[
                F.sum(F.when(F.col(r) == v, F.col(c)).otherwise(0.0)).alias(f"{r} {v} {c}")
                for r in rules
                for v in (GOOD, BAD)
                for c in ("good", "bad")
            ],
        ).first()
        if not sums["good"]:
            return VoteModel(0.5, {r: (0.5, 0.5) for r in rules})  # no rows
        # Half a vote is added to either side, so no rate is 0 or 1.
        rate = lambda r, c: (sums[f"{r} {BAD} {c}"] + 0.5) / (sums[f"{r} {BAD} {c}"] + sums[f"{r} {GOOD} {c}"] + 1)
        before, model = model, VoteModel(
            (sums["bad"] + 0.5) / (sums["good"] + sums["bad"] + 1), {r: (rate(r, "good"), rate(r, "bad")) for r in rules}
        )
        if abs(model.bad - before.bad) < 1e-6:
            break
        good = model.good_probability()
    return model


def judge(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The counts of ``measure`` per row, with ``base_failed``, ``good`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30% of the words repeated.  ``good`` is the
    probability that the text is good by the rules' votes; texts from 0.5 stay unless they
    fail the base.  Null and empty texts fail.  Rows with null or repeated ids are judged
    like all others; other columns are left out.
    """
    counts = stored(measure(df), "quality-counts")
    names = [r.name for r in rules]
    votes = counts.select("*", *[r.vote() for r in rules])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = votes.withColumn("good", fit_votes(votes, names).good_probability()).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))
