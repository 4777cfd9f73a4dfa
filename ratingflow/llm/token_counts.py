"""Exact token counts at every prefix of a text, for byte-level merge tokenizers.

A table per word holds the last token and the count of each of its prefixes, so that
questions about length limits are answered without encoding a text again.
"""

from __future__ import annotations

import json
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from ratingflow.llm.bpe import MergeVocabulary
from ratingflow.llm.common import Memory, map_columns, whole_text

#: How these tokenizers cut a text before merging: endings after an apostrophe, letters, digits or other signs,
#: each with at most one space before them, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

#: Bytes for words whose counts a worker remembers.
WORD_MEMORY = 48 << 20


class TokenCounter:
    """Token counts of one tokenizer file (JSON, byte-level merges)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space"):
            raise ValueError(f"{path}: only byte-level merge tokenizers without an added space are supported")
        if spec["normalizer"] or not steps.get("use_regex", True):
            raise ValueError(f"{path}: only tokenizers with the usual split and no normaliser are supported")
        added = [t["content"] for t in spec["added_tokens"]]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path}: added tokens that take in their surroundings are not supported")
        # The file writes a byte that is no visible Latin-1 character as one from 256 up, in order.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): chr(b) for b in shown} | {chr(256 + k): chr(b) for k, b in enumerate(hidden)}
        self.vocabulary = MergeVocabulary(
            {"".join(map(byte.__getitem__, p)): i for p, i in spec["model"]["vocab"].items() if p not in added}
        )
        self._added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self._split = regex.compile(SPLIT)
        self._words = Memory(lambda word: self._prefixes(word)[-1], WORD_MEMORY, lambda word, _: 200 + 4 * len(word))

    def _prefixes(self, word: str) -> list[int]:
        return self.vocabulary.prefix_counts(word.encode().decode("latin-1"))

    def count(self, text: str) -> int:
        """Number of tokens of ``text``; special strings inside it are one token each."""
        count, at = 0, 0
        for special in self._added.finditer(text):
            count += 1 + self._count(text[at : special.start()])
            at = special.end()
        return count + self._count(text[at:] if at else text)

    def _count(self, text: str) -> int:
        return sum(map(self._words.__getitem__, self._split.findall(text)))

    def prefix_counts(self, text: str) -> list[int]:
        """Number of tokens of ``text[:k]`` for every k from 0 to its length."""
        counts = [0]
        at = 0
        for special in [*self._added.finditer(text), None]:
            stop = special.start() if special else len(text)
            base = counts[-1]
            counts += [base + c for c in self._plain_prefixes(text[at:stop])[1:]]
            if special:
                # Inside a special string the cut text holds only a part of it, which is ordinary text.
                for k in range(special.start() + 1, special.end()):
                    counts.append(base + self._count(text[at:k]))
                counts.append(counts[stop] + 1)
                at = special.end()
        return counts

    def _plain_prefixes(self, text: str) -> list[int]:
        counts, before = [0] * (len(text) + 1), 0
        for match in self._split.finditer(text):
            start, stop = match.span()
            word = match.group()
            table = self._prefixes(word)
            at = 0
            for k, char in enumerate(word, start + 1):
                at += len(char.encode())
                counts[k] = before + table[at]
            if word[0] == "'" and len(word) == 3:
                # Cut after its first letter, "'re" is no ending but an apostrophe and a letter.
                counts[start + 2] = before + self._count(word[:2])
            before = counts[stop]
        # Where a run of white space is cut, all that is left of it is one word; uncut, its last character is not.
        for match in regex.finditer(r"\p{White_Space}{2,}(?=\P{White_Space})", text):
            table, at = self._prefixes(match.group()), 0
            for k, char in enumerate(match.group(), match.start() + 1):
                at += len(char.encode())
                counts[k] = counts[match.start()] + table[at]
        return counts

    def cut(self, text: str, limit: int) -> str:
        """The longest prefix of ``text`` with at most ``limit`` tokens."""
        counts = self.prefix_counts(text)
        return text[: max(k for k, c in enumerate(counts) if c <= limit)]


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    """The counter of the tokenizer at ``path``, read once per worker."""
    return TokenCounter(path)


def count_tokens(df: DataFrame, tokenizer_path: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty, with no bytes and no tokens.  Rows with a null or repeated
    key are counted like all others; other columns are left out.
    """

    def make():
        counter = load_counter(tokenizer_path)

        def apply(keys, texts):
            counts = [counter.count(t) for t in texts]
            return keys, [len(t.encode()) for t in texts], counts, [c > limit for c in counts]

        return apply

    kind = df.schema[key].dataType.simpleString()
    return map_columns(
        df.select(key, whole_text(text).alias("text")),
        make,
        f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean",
    )


def cut_texts(df: DataFrame, tokenizer_path: str, limit: int, text: str = "text") -> DataFrame:
    """``df`` with each text cut to its longest prefix of at most ``limit`` tokens; null stays null."""
    from pyspark.sql import functions as F

    @F.pandas_udf("string")
    def cut(texts):
        counter = load_counter(tokenizer_path)
        return texts.map(lambda t: t if t is None else counter.cut(t, limit))

    return df.withColumn(text, cut(F.col(text)))
