"""Packing documents into fixed-length training sequences by sum of squares.

A task reads its documents once, in order, and places each into a partly
filled window. A level array counts the open windows by how full they are; a
document goes to the level that leaves the sum of the squared counts
smallest, so no level piles up and later documents find windows they close
exactly. Documents longer than a window first fill whole windows of their own.

Windows that stay open are joined and cut anew when there are too many of
them and at the end of the task, so memory is bounded and hardly any padding
remains: the last tokens of a task form sequences whose lengths are powers of
two, which need none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbase.llm.common import raw_bytes, slices
from courtbase.llm.word_pieces import WordEncoder

WINDOW = 4096
#: Open windows a task holds at most: 16 MB of ids.
OPEN_WINDOWS = 1024
#: The id that ends every document.
END_ID = 2
PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
#: Bytes of an id.
ID = 4

Piece = tuple[int | None, int, bytes, int]  # document, start in it, ids, the document's tokens


class Packer:
    """Places the documents of one task; ``done`` holds finished rows until they are taken."""

    def __init__(self, first_sequence: int, window: int = WINDOW, open_windows: int = OPEN_WINDOWS):
        self.next_sequence, self.window, self.most_open = first_sequence, window, open_windows
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.n_open = 0
        self.done: list[tuple] = []

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.done.append((doc_id, start, len(ids) // ID, ids, total, self.next_sequence, offset))
            offset += len(ids) // ID
        self.next_sequence += 1

    def level_for(self, length: int) -> int:
        """The fill level whose use leaves the smallest sum of squares; 0 opens a window.

        Moving a window from level h to h + length changes the sum by
        2 * (count[h + length] - count[h]) + 2; a new window adds
        2 * count[length] + 1, and closing one takes 2 * count[h] - 1 away.
        """
        from_levels, to_levels = self.counts[1 : self.window - length + 1], self.counts[1 + length :]
        if not len(from_levels):
            return 0
        change = np.where(from_levels > 0, 2 * (to_levels - from_levels) + 2, np.iinfo(np.int64).max)
        if from_levels[-1]:
            change[-1] = 1 - 2 * from_levels[-1]
        best = int(change.argmin())
        return best + 1 if from_levels[best] and change[best] <= 2 * self.counts[length] + 1 else 0

    def place(self, piece: Piece) -> None:
        length = len(piece[2]) // ID
        level = self.level_for(length)
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        else:
            pieces = []
        pieces.append(piece)
        if level + length == self.window:
            self.close(pieces)
            return
        self.open.setdefault(level + length, []).append(pieces)
        self.counts[level + length] += 1
        self.n_open += 1
        if self.n_open > self.most_open:
            self.join_open()

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, whole = len(ids) // ID, self.window * ID
        at = 0
        while len(ids) - at >= whole:
            self.close([(doc_id, at // ID, ids[at : at + whole], total)])
            at += whole
        if at < len(ids):
            self.place((doc_id, at // ID, ids[at:], total))

    def join_open(self) -> None:
        """Empty all open windows into full ones, cutting documents where a window ends; the rest stays open."""
        pieces = [p for level in sorted(self.open) for window in self.open[level] for p in window]
        self.open, self.n_open = {}, 0
        self.counts[:] = 0
        rest = self.cut(pieces, self.window)
        if rest:
            level = sum(len(p[2]) for p in rest) // ID
            self.open[level], self.counts[level], self.n_open = [rest], 1, 1

    def cut(self, pieces: list[Piece], length: int) -> list[Piece]:
        """Close windows of ``length`` over the pieces in a row and return what is left over."""
        window, room = [], length * ID
        for doc_id, start, ids, total in pieces:
            while len(ids) >= room:
                self.close([*window, (doc_id, start, ids[:room], total)])
                start, ids, window, room = start + room // ID, ids[room:], [], length * ID
            if ids:
                window.append((doc_id, start, ids, total))
                room -= len(ids)
        return window

    def finish(self) -> None:
        self.join_open()
        rest = [p for windows in self.open.values() for window in windows for p in window]
        self.open, length = {}, self.window
        while rest:
            length //= 2
            rest = self.cut(rest, length)

    def take(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        names = [x.split()[0] for x in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Tokenise and pack every document; one row per piece of a document.

    ``vocabulary`` is a tokeniser file that every executor can open.
    ``tokens`` holds the piece's ids as little-endian unsigned 32-bit
    integers, ``start`` the ids of its document before it, ``doc_tokens`` all
    ids of the document with its end id, and ``offset`` its place in the
    sequence. Sequences have no gaps, and a sequence's length is 4,096 or a
    smaller power of two.

    A missing or empty text is a document of only the end id. Rows with the
    same ``doc_id`` or none are packed like any other. An empty table gives no
    rows. Sequence numbers are unique but not consecutive. Read ``docs`` from
    storage, so that a repeated task sees the same rows.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        packer = Packer(TaskContext.get().partitionId() << 40)
        end = end_id.to_bytes(ID, "little")
        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), raw_bytes(batch.column("text")), strict=True):
                packer.add(doc_id, encoder.encode(text.decode("utf-8", "replace")) + end)
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process: its cache serves all tasks that the worker runs."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
