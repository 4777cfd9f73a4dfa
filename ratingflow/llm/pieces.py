"""SentencePiece encoding and decoding for merge-type models with byte fallback.

Texts are encoded word by word (no piece of such a model crosses into the next word),
each word by backtracking over longest matches; see ``bpe``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256
from itertools import chain

from pyspark.sql import DataFrame

from ratingflow.llm.bpe import MergeVocabulary
from ratingflow.llm.common import Memory, map_columns, whole_text

SPACE = "▁"  # stands for a space inside pieces
NORMAL, CONTROL, BYTE = 1, 3, 6  # kinds of pieces in a model file

#: Bytes for words whose ids a worker remembers.
WORD_MEMORY = 48 << 20


class PieceModel:
    """Encoder and decoder of one model file."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        norm = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
            raise ValueError(f"{path}: only merge-type models with byte fallback are supported")
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError(f"{path}: only models that leave the text as it is and add one space are supported")
        normal = {p.piece: (i, -p.score) for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError(f"{path}: pieces that reach into the next word are not supported")
        self.ids = {p: i for p, (i, _) in normal.items()}
        self.vocabulary = MergeVocabulary({p: rank for p, (_, rank) in normal.items()})
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        letters = "".join(re.escape(p) for p in normal if len(p) == 1)
        self._runs = re.compile(f"[{letters}]+|[^{letters}]+")
        # Bytes from 128 up become lone surrogates, which mark them until they are joined to characters.
        of_bytes = {i: bytes([b]).decode("utf-8", "surrogateescape") for b, i in self.bytes.items()}
        self.surface = [
            of_bytes[i] if i in of_bytes else "" if p.type == CONTROL else p.piece.replace(SPACE, " ")
            for i, p in enumerate(model.pieces)
        ]
        self._words = Memory(self._word, WORD_MEMORY, lambda word, ids: 250 + 4 * len(word) + 8 * len(ids))

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of a word, which is given without the space mark before it."""
        out: list[int] = []
        for run in self._runs.findall(SPACE + word):
            if run[0] in self.ids:
                out += map(self.ids.__getitem__, self.vocabulary.encode(run))
            else:
                out += map(self.bytes.__getitem__, run.encode())
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, without begin and end ids; none for the empty text."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        words = marked[1:].split(SPACE)
        if "" in words:  # spaces in a row, or at an end
            words = [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", marked)]
        return list(chain.from_iterable(map(self._words.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        text = "".join(map(self.surface.__getitem__, ids))
        if not text.isascii():
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model at ``path``, read once per worker."""
    return PieceModel(path)


def encode_texts(df: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids and decoded text of every row: ``key``, ``ids`` (array of int), ``decoded``.

    Null and empty texts have no ids and decode to the empty text.  Rows with a null or
    repeated key are encoded like all others; other columns are left out.
    """

    def make():
        model = load_model(model_path)

        def apply(keys, texts):
            ids = [model.encode(t) for t in texts]
            return keys, ids, [model.decode(i) for i in ids]

        return apply

    kind = df.schema[key].dataType.simpleString()
    return map_columns(
        df.select(key, whole_text(text).alias("text")), make, f"`{key}` {kind}, ids array<int>, decoded string"
    )


def encoding_digests(df: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_tokens``, and SHA-256 of the ids joined by commas and of the decoded text.

    The same encoder as in ``encode_texts``; only digests leave the task, so long
    texts are not sent back.
    """

    def make():
        model = load_model(model_path)
        digits = [str(i) for i in range(len(model.surface))]

        def apply(keys, texts):
            counts, id_digests, text_digests = [], [], []
            for t in texts:
                ids = model.encode(t)
                counts.append(len(ids))
                id_digests.append(sha256(",".join(map(digits.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(sha256(model.decode(ids).encode()).hexdigest())
            return keys, counts, id_digests, text_digests

        return apply

    kind = df.schema[key].dataType.simpleString()
    return map_columns(
        df.select(key, whole_text(text).alias("text")),
        make,
        f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
