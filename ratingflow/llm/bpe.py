"""Exact byte-pair encoding without a merge queue.

A sequence of tokens is the encoding of a text exactly when every two neighbours are
compatible: merging their joined text again gives those two tokens.  That local rule
lets an encoder choose tokens directly (``encode``), and lets a table hold the last
token of every prefix (``prefix_counts``).
"""

from __future__ import annotations

import ahocorasick

from ratingflow.llm.common import Memory

#: Bytes for pairs of tokens whose compatibility a worker remembers, and for pieces that start others.
PAIR_MEMORY = 48 << 20


class MergeVocabulary:
    """Pieces with merge ranks (the lowest merges first, the leftmost on ties)."""

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        #: Whether two pieces can stand side by side in an encoding.
        self.compatible = Memory(
            lambda pair: self.merge(pair[0] + pair[1]) == [*pair],
            PAIR_MEMORY,
            lambda pair, _: 300 + 4 * len(pair[0]) + 4 * len(pair[1]),
        )
        #: The longest piece that starts a piece and is shorter; empty if there is none.
        self.shorter = Memory(
            lambda piece: next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.automaton), ""),
            PAIR_MEMORY,
            lambda piece, _: 250 + 8 * len(piece),
        )
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in ranks:
            # Pieces that merging never builds can't occur in an encoding.
            if len(piece) == 1 or self.merge(piece) == [piece]:
                self.automaton.add_word(piece)
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """The encoding of a short text by its definition: merge the best pair until none is left."""
        parts, ranks = list(text), self.ranks
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                rank = ranks.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank < best):
                    best, at = rank, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def encode(self, text: str) -> list[str]:
        """Pieces of ``text``, each character of which must be a piece.

        Takes the longest match, and steps back to a shorter one where it does not fit
        the token before it.  Positions from which no encoding goes on are marked, so
        none is tried twice.
        """
        if text in self.automaton:
            return [text]
        matches = [text[end - length + 1 : end + 1] for end, length in self.automaton.iter_long(text)]
        compatible, shorter = self.compatible, self.shorter
        if all(map(compatible.__getitem__, zip(matches, matches[1:], strict=False))):
            return matches
        tokens: list[str] = []
        failed = bytearray(len(text) + 1)
        ahead = iter(matches)  # goes on until one of them is shortened
        at, size, before, token = 0, len(text), "", ""
        while at < size:
            if not token:
                if ahead:
                    token = next(ahead)
                else:
                    token = text[at : next(self.automaton.iter_long(text, at))[0] + 1]
            while token and (failed[at + len(token)] or before and not compatible[before, token]):
                token, ahead = shorter[token], None
            if token:
                tokens.append(token)
                at += len(token)
                before, token = token, ""
            else:
                failed[at] = 1
                token = tokens.pop()
                at -= len(token)
                before = tokens[-1] if tokens else ""
        return tokens

    def prefix_counts(self, text: str) -> list[int]:
        """Number of tokens in the encoding of every prefix of ``text``, the empty one first.

        Of the pieces that end a prefix, exactly one is compatible with the last token
        of what stands before it; its count is one more than that part's.
        """
        counts, last = [0] * (len(text) + 1), [""] * (len(text) + 1)
        done = 0
        for end, length in self.automaton.iter(text):
            stop = end + 1
            if stop == done:
                continue
            start = stop - length
            piece = text[start:stop]
            if not start or self.compatible[last[start], piece]:
                counts[stop], last[stop], done = counts[start] + 1, piece, stop
        return counts
