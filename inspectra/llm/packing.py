"""Packing documents into training sequences of a fixed length.

Each document goes, whole, into an open window.  Which one follows the
sum-of-squares rule: an array counts the open windows of every fill level, and
the document takes the level that leaves the sum of the squared counts lowest,
so that no level gathers many windows and a fitting gap stays likely.  A
document longer than a window first fills whole windows by itself.

Every partition packs by itself with its own level array.  What is still open at
its end, or when too many windows are open, is settled: the pieces are laid end
to end and cut at the window length, and the last remainder is cut at powers of
two, lengths that need no padding.

Null texts count as empty: the end token alone.  Repeated rows are packed like
any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from inspectra.llm.texts import arrow_schema, record_batch, texts_of
from inspectra.llm.tokens import default_tokenizer, encoder

#: A piece of a document: its id, ids before the piece, the piece's ids (4 bytes each), ids of the document.
Piece = tuple[int | None, int, bytes, int]


class Packer:
    """Packs pieces into windows; full windows come out as lists of pieces."""

    def __init__(self, length: int = 4096, max_open: int = 2048):
        self.length, self.max_open, self.n_open = length, max_open, 0
        self.levels = np.zeros(length + 1, dtype=np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(length)]

    def _level(self, size: int) -> int:
        """The fill level to place ``size`` ids at; 0 opens a window."""
        counts = self.levels
        # Moving a window from level h to h + size changes the sum of squares by 2 * (counts[h + size] - counts[h] + 1);
        # a window that is full, or not yet open, has no level to count.
        change = 2 * (counts[size:] - counts[: self.length - size + 1] + 1)
        change[-1] -= 1
        change[0] = 2 * counts[size] + 1
        change[1:][counts[1 : self.length - size + 1] == 0] = np.iinfo(np.int64).max
        return int(change.argmin())

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        total, at = len(ids) // 4, 0
        while total - at >= self.length:
            yield [(doc_id, at, ids[4 * at : 4 * (at + self.length)], total)]
            at += self.length
        if at == total:
            return
        size = total - at
        level = self._level(size)
        window = self.windows[level].pop() if level else []
        self.levels[level] -= bool(level)
        self.n_open += not level
        window.append((doc_id, at, ids[4 * at :], total))
        if level + size == self.length:
            self.n_open -= 1
            yield window
        else:
            self.levels[level + size] += 1
            self.windows[level + size].append(window)
        if self.n_open > self.max_open:
            yield from self.settle()

    def settle(self) -> Iterator[list[Piece]]:
        """Close every open window without padding."""
        pieces = [p for windows in self.windows for w in windows for p in w]
        left = sum(len(p[2]) // 4 for p in pieces)
        self.__init__(self.length, self.max_open)
        window: list[Piece] = []
        room = size = self._next(left)
        for doc_id, start, ids, total in pieces:
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                window.append((doc_id, start, part, total))
                n = len(part) // 4
                start, room, left = start + n, room - n, left - n
                if not room:
                    yield window
                    window, room = [], self._next(left)

    def _next(self, left: int) -> int:
        return self.length if left >= self.length else 1 << (left.bit_length() - 1) if left else 0


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end_id: int = 2) -> DataFrame:
    """The pieces of all documents with their places in the sequences.

    (doc_id, start, length, doc_tokens, sequence_id, offset, ids): ``start`` ids
    of the document come before the piece, ``offset`` ids of the sequence.
    ``ids`` are little-endian unsigned 32-bit integers.  Every document ends
    with ``end_id``.
    """
    path = tokenizer or default_tokenizer()
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    arrow, end = arrow_schema(schema), np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(path), Packer(length)
        number = TaskContext.get().partitionId() << 40

        def closed() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield from packer.add(doc_id, encode(text.as_py()) + end)
            yield from packer.settle()

        rows: list[tuple] = []
        for number, window in enumerate(closed(), number):
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids) // 4, total, number, offset, ids))
                offset += len(ids) // 4
            if len(rows) >= 2048:
                yield record_batch(rows, arrow)
                rows = []
        if rows:
            yield record_batch(rows, arrow)

    return texts_of(docs).mapInArrow(run, schema)
