"""SentencePiece BPE encoding and decoding of whole texts.

Encoding walks a text once. Every prefix of a BPE text has exactly one possible
last piece, so a table of last pieces, filled from left to right, determines the
whole encoding: an automaton lists the pieces that end at a character, and the
longest one that is compatible with the last piece before it is the entry. Two
pieces are compatible when merging their joined text gives the two pieces back.
The ids are then read from the end of the table.

Only pieces made of spaces alone hold a space after another character, so a text is
encoded segment by segment (leading spaces plus one word), and common segments are
remembered within a bounded cache.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import bounded
from tidewater.session import job
from tidewater.sources.tables import read_table

SPACE = "▁"
_CACHED_SEGMENTS = 100_000
_CACHED_LENGTH = 48
_DECODED_AT_ONCE = 500_000

codecs.register_error("piece-bytes", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel(NamedTuple):
    """What encoding and decoding need of a model file: piece texts, scores and the
    kind of each piece ("text", "byte", "unknown" or "control")."""

    pieces: list[str]
    scores: list[float]
    kinds: list[str]
    digest: str


def load_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback whose normaliser leaves texts unchanged
    apart from one space put before them; others are refused."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    kinds = ["control" if model.is_control(i) else "byte" if model.is_byte(i) else "unknown" if model.is_unknown(i)
             else "text" for i in ids]
    pieces = [model.id_to_piece(i) for i in ids]
    if "byte" not in kinds:
        raise ValueError(f"{path}: the model has no byte pieces")
    if model.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE * 2}a{SPACE}":
        raise ValueError(f"{path}: the model changes texts before it encodes them")
    if any(SPACE in p.lstrip(SPACE) for p, kind in zip(pieces, kinds) if kind == "text"):
        raise ValueError(f"{path}: the model has pieces that span words")
    scores = [model.get_score(i) for i in ids]
    return PieceModel(pieces, scores, kinds, hashlib.sha256(repr((pieces, scores)).encode()).hexdigest())


class Encoder:
    """Encodes and decodes texts with one model."""

    def __init__(self, model: PieceModel):
        self.pieces = model.pieces
        self.ranks = {p: (-score, i) for i, (p, score, kind) in enumerate(zip(*model[:3])) if kind == "text"}
        self.bytes = [i for i, kind in enumerate(model.kinds) if kind == "byte"]
        self.automaton = ahocorasick.Automaton()
        for piece, (_, i) in self.ranks.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        breaks = "\n" if not any("\n" in p for p in self.ranks) else SPACE
        self.segments = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|{breaks}").findall
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        raw = [b"" if kind == "control" else bytes([self.bytes.index(i)]) if kind == "byte"
               else " ⁇ ".encode() if kind == "unknown" else p.replace(SPACE, " ").encode()
               for i, (p, kind) in enumerate(zip(model.pieces, model.kinds))]
        self.piece_lengths = np.array([len(x) for x in raw])
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_data = np.frombuffer(b"".join(raw), np.uint8)

    def merged(self, text: str) -> list[int]:
        """BPE by its definition, for the few characters of two joined pieces: merge
        the neighbours that make the best-scored piece, the leftmost of equals."""
        parts = list(text)
        while True:
            best = min(((self.ranks[a + b][0], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks),
                       default=None)
            if best is None:
                return [self.ranks[p][1] if p in self.ranks else -1 for p in parts]
            k = best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def fits(self, before: int, piece: int) -> bool:
        """Whether ``piece`` can follow ``before`` (-1: nothing, or a character that
        no piece holds)."""
        known = self.compatible.get((before, piece))
        if known is None:
            if len(self.compatible) > 2 * _CACHED_SEGMENTS:
                self.compatible.clear()
            own = [piece] if before < 0 else [before, piece]
            known = self.compatible[before, piece] = self.merged("".join(self.pieces[i] for i in own)) == own
        return known

    def encode_segment(self, text: str) -> list[int]:
        last: list[int] = [-1] * (len(text) + 1)
        size = [1] * (len(text) + 1)
        compatible = self.compatible
        for end, (piece, length) in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                before = last[end - length]
                fits = compatible.get((before, piece))
                if fits or fits is None and self.fits(before, piece):
                    last[end], size[end] = piece, length
        ids, end = [], len(text)
        while end:
            if last[end] < 0:
                ids += [self.bytes[b] for b in reversed(text[end - 1].encode())]
            else:
                ids.append(last[end])
            end -= size[end]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers."""
        if not text:
            return b""
        known, found = self.known, []
        for segment in self.segments(SPACE + text.replace(" ", SPACE)):
            ids = known.get(segment)
            if ids is None:
                ids = np.array(self.encode_segment(segment), np.int32).tobytes()
                if len(segment) <= _CACHED_LENGTH:
                    if len(known) >= _CACHED_SEGMENTS:
                        known.clear()
                    known[segment] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """The text of an id list: byte pieces give their bytes back (a byte that is
        no part of a character becomes U+FFFD), control ids give nothing, and the
        space put before the text is taken off."""
        parts = []
        for at in range(0, len(ids), _DECODED_AT_ONCE):
            some = ids[at:at + _DECODED_AT_ONCE]
            lengths = self.piece_lengths[some]
            shift = np.repeat(self.piece_starts[some] - np.cumsum(lengths) + lengths, lengths)
            parts.append(self.piece_data[shift + np.arange(len(shift))].tobytes())
        data = b"".join(parts)
        shown = next((i for i in ids if self.piece_lengths[i]), None)
        if shown is not None and self.pieces[shown].startswith(SPACE):
            data = data[1:]
        return data.decode("utf-8", "piece-bytes")


#: The encoder that a Python process used last, by model, and the timer that drops it.
_encoders: dict[str, Encoder] = {}
_timers: list[threading.Timer] = []
#: Seconds after which an unused encoder is dropped.
IDLE_SECONDS = 5.0


@contextmanager
def _encoder(model: PieceModel) -> Iterator[Encoder]:
    """The process's encoder for the model. The next task finds its caches filled, but
    they are large, so they don't stay in a process that goes on to other work."""
    while _timers:
        _timers.pop().cancel()
    encoder = _encoders.get(model.digest) or Encoder(model)
    _encoders.clear()
    _encoders[model.digest] = encoder
    try:
        yield encoder
    finally:
        timer = threading.Timer(IDLE_SECONDS, _encoders.clear)
        timer.daemon = True
        _timers.append(timer)
        timer.start()


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` (``text string`` and any other columns but ``ids``) with ``ids
    array<int>``, the pieces of the whole text without begin or end ids.

    A NULL or empty text has no ids. The model file is read on the driver.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))
    schema = docs.drop("ids").withColumn("ids", F.array().cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _encoder(model.value) as encoder:
            for batch in bounded(batches):
                found = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
                ends = np.cumsum([0] + [len(x) // 4 for x in found], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.record_batch([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return docs.drop("ids").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (``ids array<int>`` and any other columns but ``decoded``) with
    ``decoded string``; NULL or no ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(load_model(model_path))
    schema = encoded.drop("decoded").withColumn("decoded", F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _encoder(model.value) as encoder:
            for batch in batches:
                lists = batch.column("ids")
                texts = [encoder.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in lists]
                yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.drop("decoded").mapInArrow(decode, schema)


def model_file(folder: str | None = None) -> str:
    """The 32,000-piece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@job
def token_digests(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the decoded text."""
    path = model_path or model_file()
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return decode_ids(encode_texts(docs, path).drop("text"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
