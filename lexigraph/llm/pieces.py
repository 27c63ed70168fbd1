"""SentencePiece encoding and decoding with a weighted transducer.

The transducer is the composition of three parts: the normaliser (blanks become the mark
``▁``, one mark is put in front), the pieces, and the byte fallback for characters that no
piece covers.  The model merges pairs by rank, so a weight per piece cannot express its
result.  Weights sit on pairs of neighbouring pieces instead: a pair costs nothing when
merging its joined text yields the same two pieces again, and infinitely much otherwise.
A sequence of pieces is the model's encoding exactly when every neighbouring pair has that
property, so the one path of finite weight is the tropical shortest path.  The search
tries long pieces first and backs out of dead ends.

No piece holds letters next to other characters, or a mark after another character.  So a
text falls into runs that no piece spans, and each different run is searched once and
remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexigraph.llm.words import utf8

MARK = "▁"
#: Words remembered per worker before the memory is emptied.
MEMORY_WORDS = 1_000_000

_compiled: dict[int, PieceTransducer] = {}


class PieceTransducer:
    """Encoder and decoder for a BPE model with byte fallback and identity normalisation."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto.FromString(model)
        norm = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or norm.precompiled_charsmap or norm.remove_extra_whitespaces:
            raise ValueError("only BPE models that leave characters and blanks as they are can be compiled")
        kind = proto.ModelProto.SentencePiece
        self.prefix = MARK if norm.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kind.NORMAL}
        self.rank = {p.piece: -p.score for p in spec.pieces if p.type == kind.NORMAL}
        fallback = [i for i, p in enumerate(spec.pieces) if p.type == kind.BYTE]
        if len(fallback) != 256:
            raise ValueError("the model has no byte fallback")
        self.bytes = fallback
        #: Letters that some piece holds next to a character that is none; they count as none.
        mixed = re.escape("".join({c for p in self.ids for pair in re.findall(r"(?=([^\W_][^\w▁]|[^\w▁][^\W_]))", p)
                                   for c in pair if c.isalnum()}))
        self.segment = re.compile(
            f"{MARK}*(?:[^\\W_{mixed}]+|(?:(?!{MARK})[\\W_{mixed}])+)|{MARK}+")
        if not all(map(self.segment.fullmatch, self.ids)):
            raise ValueError("a piece spans letters and other characters")
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            sizes.setdefault(piece[:2], {1}).add(len(piece))
        #: Lengths of the pieces that start with two given characters, longest first.
        self.sizes = {start: tuple(sorted(found, reverse=True)) for start, found in sizes.items()}
        self.surface = [b""] * len(spec.pieces)
        for piece, i in self.ids.items():
            self.surface[i] = piece.replace(MARK, " ").encode()
        for value, i in enumerate(fallback):
            self.surface[i] = bytes([value])
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces that merging by rank makes of a short text."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == float("inf"):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def joins(self, left: str, right: str) -> bool:
        """Whether the pair has a finite weight."""
        key = (left, right)
        if key not in self.pairs:
            if len(self.pairs) >= MEMORY_WORDS:
                self.pairs.clear()
            self.pairs[key] = self.merged(left + right) == [left, right]
        return self.pairs[key]

    def path(self, word: str) -> list[str]:
        """The shortest path over one word; a character without a piece stands for itself."""
        ids, pairs, sizes, n = self.ids, self.pairs, self.sizes, len(word)
        pieces: list[str] = []
        dead: set[tuple[int, str]] = set()
        at, limit, before = 0, n, None
        while at < n:
            for k in sizes.get(word[at:at + 2], (1,)):
                if k > limit:
                    continue
                piece = word[at:at + k]
                if piece in ids:
                    if before is None or pairs.get((before, piece)) or (before, piece) not in pairs and self.joins(before, piece):
                        if not dead or (at + k, piece) not in dead:
                            break
                elif k == 1:
                    break
            else:
                last = pieces.pop()
                dead.add((at, last))
                at, limit = at - len(last), len(last) - 1
                before = pieces[-1] if pieces and pieces[-1] in ids else None
                continue
            pieces.append(piece)
            before = piece if piece in ids else None
            at += k
            limit = n - at
        return pieces

    def _word_ids(self, word: str) -> bytes:
        if len(self.words) >= MEMORY_WORDS:
            self.words.clear()
        ids: list[int] = []
        for piece in self.path(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        self.words[word] = found = np.array(ids, np.int32).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; none for an empty text."""
        if not text:
            return np.empty(0, np.int32)
        known, find = self.words.get, self._word_ids
        words = self.segment.findall(self.prefix + text.replace(" ", MARK))
        return np.frombuffer(b"".join([known(w) or find(w) for w in words]), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 bytes of a piece sequence; the inverse of ``encode`` for texts without the mark itself."""
        return b"".join(map(self.surface.__getitem__, ids.tolist()))[len(self.prefix):]


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file in any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def _encode(batches: Iterator[pa.RecordBatch], model: bytes, key: str, text: str) -> Iterator[pa.RecordBatch]:
    tool = _compiled.get(hash(model))
    if tool is None:
        tool = _compiled[hash(model)] = PieceTransducer(model)
    for batch in batches:
        ids, exact = [], []
        for raw in utf8(batch[text]):
            found = tool.encode(raw.decode("utf-8", "replace"))
            ids.append(found)
            exact.append(tool.decode(found) == raw)
        ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
        flat = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch[key], pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(np.diff(ends).astype(np.int64)),
             pa.array(exact, pa.bool_())], names=[key, "pieces", "n_pieces", "round_trip"])


def encode_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: (key, pieces, n_pieces, round_trip).

    ``round_trip`` says whether decoding the pieces gives the text back byte for byte; it is
    false only for texts that hold the mark ``▁`` itself or invalid UTF-8.  Null and empty
    texts have no pieces; repeated rows stay; other columns are left out.
    """
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        partial(_encode, model=model, key=key, text=text),
        f"`{key}` {kind}, pieces array<int>, n_pieces long, round_trip boolean")
