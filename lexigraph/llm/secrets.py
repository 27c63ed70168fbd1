"""Secret scans: pattern spans plus the spans that a linear-chain conditional random field tags.

Patterns find assignments of passwords and tokens, access keys and long hexadecimal runs.  A
conditional random field then labels every word as the begin of a secret, inside one or
outside, from the word's shape, its neighbours and the file's share of digits and symbols.  It
learns from words that the patterns mark, in a bounded sample of the texts that hold some and one
of the others, and finds secrets of the same look that no pattern covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexigraph.llm.sampling import about
from lexigraph.llm.words import Block, Words, blocks, find_words
from lexigraph.session import scratch_path

KINDS = ("assign", "access", "hex", "tagged")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(b"(?i:" + b"|".join(_NAMES) + rb""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{24,}")

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
OUTSIDE, BEGIN, INSIDE = range(3)
WINDOW = 9
N_FEATURES = 24


@dataclass(frozen=True)
class Tagger:
    """Weights of the word features for each label, and of each pair of neighbouring labels."""

    emit: np.ndarray
    move: np.ndarray


@dataclass
class _Scan:
    """Texts of a block, each followed by a newline, with their words and pattern spans."""

    block: Block
    words: Words
    names: list[int]  # starts of words for secrets, such as "token"
    spans: np.ndarray  # kind, start byte, end byte; by start, then kind


def _find_names(raw: bytes) -> list[int]:
    raw, found = raw.lower(), []
    for name in _NAMES:
        at = raw.find(name)
        while at >= 0:
            found.append(at)
            at = raw.find(name, at + 1)
    return sorted(found)


def _assignments(raw: bytes, names: list[int]) -> Iterator[re.Match]:
    """What ``_ASSIGN.finditer`` gives, tried only where a name starts."""
    free = 0
    for at in names:
        if at >= free and (m := _ASSIGN.match(raw, at)):
            free = m.end()
            yield m


def _find_spans(block: Block) -> tuple[Block, list[int], np.ndarray]:
    """The block with a newline behind each text, its names and pattern spans.

    Patterns run once over the block; no pattern matches a newline, so none spans two texts.
    """
    ends = block.offsets[1:]
    spaced = Block(block.first, np.insert(block.data, ends, 10), block.offsets + np.arange(len(block.offsets)))
    raw = spaced.data.tobytes()
    names = _find_names(raw)
    found = [(0, *m.span()) for m in _assignments(raw, names) if m.end(1) - m.start(1) >= 6]
    found += [(1, *m.span()) for m in _ACCESS.finditer(raw) if m.end() - m.start() >= 20]
    found += [(2, *m.span()) for m in _HEX.finditer(raw)]
    spans = np.array(sorted(found, key=lambda s: (s[1], s[0])), np.int64).reshape(-1, 3)
    return spaced, names, spans


def _scan(block: Block) -> _Scan:
    spaced, names, spans = _find_spans(block)
    return _Scan(spaced, find_words(spaced), names, spans)


def _shift(x: np.ndarray, by: int, text: np.ndarray) -> np.ndarray:
    """The feature of the word ``by`` places further on in the same text, else 0."""
    out = np.zeros_like(x)
    if 0 < abs(by) < len(x):
        here, there = (slice(None, -by), slice(by, None)) if by > 0 else (slice(-by, None), slice(None, by))
        out[here] = x[there] * (text[here] == text[there])
    return out


def _word_features(scan: _Scan) -> np.ndarray:
    data, words, offsets = scan.block.data, scan.words, scan.block.offsets
    n = len(words.start)

    def count(member: np.ndarray, per_text: bool = False) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int32)
        np.cumsum(member, out=total[1:])
        return total[offsets[1:]] - total[offsets[:-1]] if per_text else total[words.end] - total[words.start]

    digit = (data >= 48) & (data <= 57)
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    mark = (data == 61) | (data == 58)
    odd = (data < 48) & (data > 32)
    text = np.repeat(np.arange(len(scan.block)), np.diff(words.first))
    length, digits, uppers, lowers = words.end - words.start, count(digit), count(upper), count(lower)
    hexes = digits + count(((data | 32) >= 97) & ((data | 32) <= 102))
    named = np.zeros(n, bool)
    named[np.searchsorted(words.start, np.array(scan.names, np.int64), "right") - 1] = True
    marks = count(mark) > 0
    mixed = (length >= 12) & (digits >= 3) & (digits + uppers + lowers >= 0.8 * length) & (uppers + lowers > 0)
    size = np.maximum(np.diff(offsets), 1)
    x = np.zeros((n, N_FEATURES), np.float32)
    columns = [
        np.ones(n), length >= 12, length >= 20, length >= 32, digits > 0, digits >= 0.2 * length, mixed,
        mixed & (hexes >= length - 3),
        digits + uppers + lowers + count(odd) < length, marks, named, length <= 2,
        _shift(named, -1, text), _shift(named, -2, text), _shift(marks, -1, text), _shift(marks, 1, text),
        _shift(mixed, 1, text), _shift(mixed, 2, text), _shift(mixed, -1, text),
        named & _shift(marks, 1, text) & _shift(mixed, 2, text), named & marks & _shift(mixed, 1, text),
        named & marks & mixed, (count(digit, True) / size)[text], (count(odd, True) / size)[text],
    ]
    for k, column in enumerate(columns):
        x[:, k] = column
    return x


def _marked(scan: _Scan) -> np.ndarray:
    """The label of each word by the pattern spans."""
    label = np.zeros(len(scan.words.start), np.int8)
    for _, start, end in scan.spans:
        a, b = np.searchsorted(scan.words.end, start, "right"), np.searchsorted(scan.words.start, end, "left")
        if not label[a:b].any():
            label[a:b], label[a] = INSIDE, BEGIN
    return label


def _windows(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Windows of words with labels: around every marked word's span, and two elsewhere in each text."""
    for batch in batches:
        xs, ys = [], []
        for block in blocks(batch[text]):
            scan = _scan(block)
            x, y = _word_features(scan), _marked(scan)
            first, last = scan.words.first[:-1], scan.words.first[1:] - WINDOW
            roomy = first <= last
            at = np.concatenate((first[roomy], ((first + last) // 2)[roomy], np.flatnonzero(y == BEGIN) - 3))
            text_of = np.searchsorted(scan.words.first, at, "right") - 1
            at = at[(at >= 0) & (at + WINDOW <= scan.words.first[np.minimum(text_of + 1, len(block))])]
            take = at[:, None] + np.arange(WINDOW)
            xs.append(x[take].reshape(len(at), WINDOW * N_FEATURES))
            ys.append(y[take])
        x, y = np.concatenate(xs or [np.zeros((0, WINDOW * N_FEATURES))]), np.concatenate(ys or [np.zeros((0, WINDOW))])
        yield pa.RecordBatch.from_arrays([pa.array([r.astype(np.float32).tobytes() for r in x], pa.binary()),
                                          pa.array([r.astype(np.int8).tobytes() for r in y], pa.binary())],
                                         names=["x", "y"])


def _held(batches: Iterator[pa.RecordBatch], key: str, text: str) -> Iterator[pa.RecordBatch]:
    """Whether each text has a pattern span."""
    for batch in batches:
        held = [np.zeros(0, bool)]
        for block in blocks(batch[text]):
            spaced, _, spans = _find_spans(block)
            held.append(np.bincount(np.searchsorted(spaced.offsets, spans[:, 1], "right") - 1, minlength=len(block)) > 0)
        yield pa.RecordBatch.from_arrays([batch[key], pa.array(np.concatenate(held))], names=[key, "held"])


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = 3000, steps: int = 150) -> Tagger | None:
    """Learn a tagger from about ``most`` texts with pattern spans and as many others; None when no text has any."""
    path = scratch_path(docs.sparkSession, "texts-with-secrets")
    (docs.select(key, text).mapInArrow(partial(_held, key=key, text=text), f"`{key}` {docs.schema[key].dataType.simpleString()}, held boolean")
     .write.parquet(path))
    known = docs.sparkSession.read.parquet(path)
    few = about(known.where("held"), key, most).unionByName(about(known.where("not held"), key, most)).select(key).distinct()
    rows = docs.select(key, text).join(F.broadcast(few), key, "left_semi").mapInArrow(partial(_windows, text=text), "x binary, y binary").collect()
    pairs = sorted((bytes(r["x"]), bytes(r["y"])) for r in rows)
    x = np.frombuffer(b"".join(p[0] for p in pairs), np.float32).reshape(-1, WINDOW, N_FEATURES)
    y = np.frombuffer(b"".join(p[1] for p in pairs), np.int8).reshape(-1, WINDOW).astype(int)
    if not y.any():
        return None
    n, eye, flat = len(x), np.eye(3), x.reshape(-1, N_FEATURES).astype(float)
    emit, move = np.zeros((N_FEATURES, 3)), np.zeros((3, 3))
    speed = [np.zeros_like(emit), np.zeros_like(move)]
    size = [np.zeros_like(emit), np.zeros_like(move)]
    seen_emit = flat.T @ eye[y.ravel()] / n
    seen_move = np.einsum("nwa,nwb->ab", eye[y[:, :-1]], eye[y[:, 1:]]) / n
    for step in range(1, steps + 1):
        score = np.ascontiguousarray((flat @ emit).reshape(n, WINDOW, 3).transpose(1, 2, 0))
        ahead, back = np.zeros((2, WINDOW, 3, n))
        ahead[0] = score[0]
        for k in range(1, WINDOW):
            ahead[k] = _log_sum(ahead[k - 1][:, None] + move[:, :, None], 0) + score[k]
        for k in range(WINDOW - 2, -1, -1):
            back[k] = _log_sum(move[:, :, None] + (score[k + 1] + back[k + 1])[None], 1)
        total = _log_sum(ahead[-1], 0)
        single = np.exp(ahead + back - total)
        expected_move = sum(np.exp(ahead[k][:, None] + move[:, :, None] + (score[k + 1] + back[k + 1])[None] - total).sum(2)
                            for k in range(WINDOW - 1)) / n
        slopes = (seen_emit - flat.T @ single.transpose(2, 0, 1).reshape(-1, 3) / n - 1e-4 * emit, seen_move - expected_move - 1e-4 * move)
        for weights, slope, v, s in zip((emit, move), slopes, speed, size, strict=True):
            v += 0.1 * (slope - v)
            s += 0.01 * (slope ** 2 - s)
            weights += 0.15 * (v / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return Tagger(emit, move)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def best_labels(score: np.ndarray, move: np.ndarray) -> list[int]:
    """Viterbi path over a run of words that words outside secrets enclose."""
    best, back = score[0] + move[OUTSIDE], []
    for row in score[1:]:
        options = best[:, None] + move
        back.append(options.argmax(0))
        best = options.max(0) + row
    path = [int((best + move[:, OUTSIDE]).argmax())]
    for pointers in reversed(back):
        path.append(int(pointers[path[-1]]))
    return path[::-1]


def _tagged(scan: _Scan, tagger: Tagger) -> list[tuple[int, int, int]]:
    """Byte spans that the tagger finds outside the pattern spans.

    Where a word's lead for ``outside`` exceeds all that another label can gain on the
    transitions beside it, every best path passes through ``outside``; only the runs between
    such words are decoded.
    """
    score, move = _word_features(scan) @ tagger.emit, tagger.move
    gain = (move - move[:, [OUTSIDE]]).max(0) + (move - move[OUTSIDE]).max(1)
    open_ = (score[:, [OUTSIDE]] <= score[:, 1:] + gain[1:]).any(1)
    text = np.repeat(np.arange(len(scan.block)), np.diff(scan.words.first))
    at = np.flatnonzero(open_)
    found = []
    for run in np.split(at, np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1) if len(at) else []:
        labels = best_labels(score[run], tagger.move)
        for k, label in enumerate(labels):
            if label == BEGIN or label == INSIDE and (k == 0 or labels[k - 1] == OUTSIDE):
                stop = k + 1
                while stop < len(labels) and labels[stop] == INSIDE:
                    stop += 1
                found.append((3, int(scan.words.start[run[k]]), int(scan.words.end[run[stop - 1]])))
    if not len(scan.spans):
        return found
    reach = np.maximum.accumulate(scan.spans[:, 2])
    before = [np.searchsorted(scan.spans[:, 1], end, "left") - 1 for _, _, end in found]
    return [s for s, k in zip(found, before, strict=True) if k < 0 or reach[k] <= s[1]]


def _spans(column: pa.Array, tagger: Tagger | None) -> Iterator[tuple[_Scan, np.ndarray, np.ndarray]]:
    """Per block: the scan, all spans by start then kind, and the text of each span."""
    for block in blocks(column):
        scan = _scan(block)
        spans = scan.spans
        if tagger is not None and (more := _tagged(scan, tagger)):
            spans = np.concatenate((spans, np.array(more)))
            spans = spans[np.lexsort((spans[:, 0], spans[:, 1]))]
        yield scan, spans, np.searchsorted(scan.block.offsets, spans[:, 1], "right") - 1


def _span_rows(batches: Iterator[pa.RecordBatch], tagger: Tagger | None, key: str, text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds, starts, stops, counts = [], [], [], [np.zeros(1, np.int64)]
        for scan, spans, owner in _spans(batch[text], tagger):
            points = np.concatenate(([0], np.cumsum((scan.block.data & 0xC0) != 0x80)))
            base = points[scan.block.offsets[owner]]
            kinds.append(spans[:, 0])
            starts.append(points[spans[:, 1]] - base)
            stops.append(points[spans[:, 2]] - base)
            counts.append(np.bincount(owner, minlength=len(scan.block)))
        flat = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (kinds, starts, stops)]
        items = pa.StructArray.from_arrays(
            [pa.array(KINDS).take(pa.array(flat[0])), pa.array(flat[1], pa.int32()), pa.array(flat[2], pa.int32())],
            names=["kind", "start", "end"])
        ends = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
        yield pa.RecordBatch.from_arrays([batch[key], pa.ListArray.from_arrays(ends, items)], names=[key, "spans"])


def find_secrets(docs: DataFrame, tagger: Tagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of secrets in every whole text: (key, spans of kind, start, end).

    Positions count code points, the end exclusive; spans come by start, then kind.  ``assign``,
    ``access`` and ``hex`` come from patterns, ``tagged`` from the tagger, which adds only
    spans that touch no pattern span.  Null and empty texts have none; repeated rows stay.
    """
    return docs.select(key, text).mapInArrow(partial(_span_rows, tagger=tagger, key=key, text=text),
                                             f"`{key}` {docs.schema[key].dataType.simpleString()}, spans {SPANS_TYPE}")


def _masked(batches: Iterator[pa.RecordBatch], tagger: Tagger | None, text: str, mask: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column, out = batch[text], []
        for scan, spans, owner in _spans(column, tagger):
            raw, offsets = scan.block.data.tobytes(), scan.block.offsets
            cuts = np.searchsorted(owner, np.arange(len(scan.block) + 1))
            for i in range(len(scan.block)):
                parts, at = [], int(offsets[i])
                for _, start, end in spans[cuts[i]:cuts[i + 1]].tolist():
                    if start >= at:
                        parts += [raw[at:start], mask]
                    at = max(at, end)
                out.append(b"".join([*parts, raw[at:offsets[i + 1] - 1]]))
        texts = pa.array(out, pa.binary()).cast(pa.string())
        kept = pa.compute.if_else(column.is_null(), pa.scalar(None, pa.string()), texts) if len(out) else column
        yield batch.set_column(batch.schema.get_field_index(text), text, kept)


def mask_secrets(docs: DataFrame, tagger: Tagger | None, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with each secret (overlapping ones together) replaced by a mask; null stays null."""
    return docs.mapInArrow(partial(_masked, tagger=tagger, text=text, mask=mask.encode()), docs.schema)
