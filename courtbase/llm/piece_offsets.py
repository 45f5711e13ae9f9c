"""SentencePiece encoding that keeps every piece's place in the original text.

Before it is cut into pieces, a text is normalised: at each position the
longest prefix found in the model's compiled character map is replaced. The
normaliser here does the same and records, for each byte it writes, the bytes
it came from, so a piece's span in the normalised text leads back to a span
of the original.

Models that change nothing but spaces never join pieces across the start of a
word. For them a text's pieces are those of its words, and most words are
found in a cache.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from courtbase.llm.common import raw_bytes, slices

ENCODED = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
DECODED = "doc_id long, ids array<int>, text string"
#: Words kept in a worker's cache, and the bytes of the longest; all others are encoded each time.
CACHED_WORDS, CACHED_BYTES = 150_000, 32
SPACE = "▁".encode()  # the sign that stands for a space in pieces
#: A word with the spaces or the line break before it.
WORDS = re.compile(rb"\n[^\n ]*| +[^\n ]*")


class CharacterMap:
    """The compiled map: a double-array trie of prefixes, then their replacements, each ended by a zero byte."""

    def __init__(self, compiled: bytes):
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = struct.unpack(f"<{size // 4}I", compiled[4 : 4 + size])
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest prefix of ``text[at:]`` in the map."""
        if not self.units:
            return None

        def step(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        found, node = None, step(self.units[0])
        for length in range(1, len(text) - at + 1):
            byte = text[at + length - 1]
            node ^= byte
            unit = self.units[node]
            if unit & 0x800000FF != byte:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                found = length, self.replacements[value : self.replacements.index(b"\0", value)]
        return found


class Normalizer:
    """A model's text normalisation with source positions."""

    def __init__(self, spec: sentencepiece_model_pb2.NormalizerSpec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def parts(self, text: bytes) -> Iterator[tuple[bytes, int, int]]:
        """Replacements in order, with the source bytes each stands for."""
        at = 0
        while at < len(text):
            found = self.map.longest(text, at)
            if found:
                length, new = found
            else:
                length = 1
                while at + length < len(text) and text[at + length] & 0xC0 == 0x80:
                    length += 1
                new = text[at : at + length]
            yield new, at, at + length
            at += length

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised text, and for each of its bytes the start and end of its source."""
        out, starts, ends = bytearray(), [], []

        def write(new: bytes, start: int, end: int) -> None:
            out.extend(new)
            starts.extend([start] * len(new))
            ends.extend([end] * len(new))

        parts = list(self.parts(text))
        if self.trim:
            while parts and not parts[0][0].strip(b" "):
                parts.pop(0)
        if self.prefix and parts:
            write(SPACE, parts[0][1], parts[0][1])
        after_space = self.trim
        for new, start, end in parts:
            for char in re.findall(rb"[\x00-\x7f\xc0-\xff][\x80-\xbf]*", new):
                if char == b" ":
                    if not (self.trim and after_space):
                        write(SPACE, start, end)
                    after_space = True
                else:
                    write(char, start, end)
                    after_space = False
        while self.trim and out.endswith(SPACE):
            del out[-len(SPACE) :], starts[-len(SPACE) :], ends[-len(SPACE) :]
        return bytes(out), np.array(starts, np.int32), np.array(ends, np.int32)


class OffsetEncoder(dict):
    """Encodes texts; as a dict it maps a word to its ids as bytes of 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model.serialized_model_proto())
        self.normalize = Normalizer(proto.normalizer_spec)
        signs = [p.piece.encode() for p in proto.pieces]
        self.sizes = np.array([1 if p.type == p.BYTE else len(s) for p, s in zip(proto.pieces, signs, strict=True)])
        self.unknown = self.model.unk_id()
        self.space = self.model.piece_to_id(SPACE.decode())
        #: Original bytes of a piece in a text whose only change is the sign for spaces.
        self.plain_sizes = np.array(
            [1 if p.type == p.BYTE else len(s.replace(SPACE, b" ")) for p, s in zip(proto.pieces, signs, strict=True)], np.int32
        )
        self.by_word = (
            self.normalize.prefix
            and not self.normalize.trim
            and not self.normalize.map.units
            and not any(SPACE in s.lstrip(SPACE) or b"\n" in s for s in signs)
            and not any(p.type == p.USER_DEFINED for p in proto.pieces)
            and proto.trainer_spec.byte_fallback
            and not proto.trainer_spec.treat_whitespace_as_suffix
        )

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a whole text, and the original bytes from and to which each piece reaches."""
        ids = np.array(self.model.encode(text.decode("utf-8", "replace")), np.int32)
        normal, starts, ends = self.normalize(text)
        sizes = self.sizes[ids]
        for i in np.flatnonzero(ids == self.unknown):  # one unknown piece stands for all characters up to the next
            at, after = int(sizes[:i].sum()), int(sizes[i + 1 :][ids[i + 1 :] != self.unknown].sum())
            rest = len(normal) - at - after
            following = np.flatnonzero(ids[i + 1 :] == self.unknown)
            if len(following):
                until = i + 1 + following[0]
                known = [self.model.id_to_piece(int(x)).encode() for x in ids[i + 1 : until]]
                rest = normal.index(b"".join(known), at + 1) - at
            sizes[i] = rest
        if sizes.sum() != len(normal):
            raise ValueError("the pieces do not cover the normalised text")
        if not len(ids):
            return ids, ids, ids
        last = np.cumsum(sizes)
        return ids, starts[last - sizes], ends[last - 1]

    def plain_spans(self, text: bytes, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``spans`` for a text that is only given a space in front; pieces of part of a character span all of it."""
        sizes = self.plain_sizes[ids]
        ends = np.cumsum(sizes, dtype=np.int32) - 1
        starts = np.maximum(ends - sizes, 0)
        if text.isascii():
            return ids, starts, ends
        within = np.append(np.frombuffer(text, np.uint8) & 0xC0 == 0x80, False)
        places = np.arange(len(within), dtype=np.int32)
        first = np.maximum.accumulate(np.where(within, 0, places))
        after = np.minimum.accumulate(np.where(within, len(text), places)[::-1])[::-1]
        return ids, first[starts], after[ends]

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words, each starting with a line break or with spaces, the first of which is the one that the model adds."""
        words = list(words)
        lines = [w[:1] == b"\n" for w in words]
        texts = [(w if line else w[1:]).decode("utf-8", "replace") for w, line in zip(words, lines, strict=True)]
        encoded = self.model.encode(texts, num_threads=1) if words else []
        found = {w: struct.pack(f"<{len(x) - line}i", *x[line:]) for w, line, x in zip(words, lines, encoded, strict=True)}
        if b" " in found:  # a single space at the end of a text
            found[b" "] = struct.pack("<i", self.space)
        return found

    def encode(self, texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """As ``spans`` for each text, by words where the model allows it; pieces may join the signs that stand for spaces."""
        plain = [self.by_word and text != b"" and SPACE not in text for text in texts]
        words = [WORDS.findall(b" " + text) if p else [] for text, p in zip(texts, plain, strict=True)]
        new = self.learn(set().union(*words) - self.keys())
        for text, p, own in zip(texts, plain, words, strict=True):
            yield self.plain_spans(text, np.frombuffer(b"".join([self.get(w) or new[w] for w in own]), "<i4")) if p else self.spans(text)
        room = max(0, CACHED_WORDS - len(self))
        self.update(islice(((w, ids) for w, ids in new.items() if len(w) <= CACHED_BYTES), room))


@lru_cache(maxsize=1)
def _encoder(path: str) -> OffsetEncoder:
    """One encoder per worker process: its cache serves all tasks that the worker runs."""
    return OffsetEncoder(path)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int32)))


def encode_documents(docs: DataFrame, model: str, decoded: bool = False) -> DataFrame:
    """Piece ids of every text, each with the byte span [start, end) of the original UTF-8 text it stands for.

    ``model`` is a model file that every executor can open. Ids equal those
    of the sentencepiece library without begin and end ids. The space that the
    model puts before a text has an empty span. With ``decoded`` the text that
    the library makes of the ids is added as ``text``.

    Missing and empty texts have no pieces. Repeated rows give repeated
    results, an empty table none.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in slices(batches, "text"):
            if batch.num_rows:
                found = list(encoder.encode(raw_bytes(batch.column("text"))))
                columns = dict(zip(("ids", "starts", "ends"), (_lists(list(x)) for x in zip(*found, strict=True)), strict=True))
                if decoded:
                    texts = [encoder.model.decode(ids.tolist()) if len(ids) else "" for ids, *_ in found]
                    columns["text"] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **columns})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED + ", text string" * decoded)


@lru_cache(maxsize=1)
def _decoder(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """The text that the sentencepiece library makes of each row's ``ids``; ids that are missing count as none."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            texts = [_decoder(model).decode(ids) if ids else "" for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "ids"]).columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, DECODED)
