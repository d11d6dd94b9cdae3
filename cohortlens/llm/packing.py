"""Packing of tokenised documents into training sequences of a fixed length.

Documents are packed as they stream through a task, by best fit with bounded space: a
piece goes to the open sequence that it fills best. Open sequences are kept by their free
space, with one bit for each size that occurs, so the best one is found without a search.
When too many are open, the fullest is closed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.byte_pairs import BytePairs

OPEN_SEQUENCES = 4096
SCHEMA = ("doc_id bigint, piece int, start bigint, length bigint, ids binary, "
          "sequence_id bigint, offset bigint")
PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                   ("length", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()),
                   ("offset", pa.int64())])


class OpenSequences:
    """Sequences that still take pieces, found by free space."""

    def __init__(self, capacity: int, most: int) -> None:
        self.capacity, self.most = capacity, most
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sizes = 0      # bit s is set if some open sequence has s tokens free
        self.open = self.begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece, and the piece's offset in it."""
        fitting = self.sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.begun
            self.begun += 1
        left = free - length
        if left:
            self.by_free[left].append(number)
            self.sizes |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.sizes & -self.sizes).bit_length() - 1)
        return number, self.capacity - free

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.sizes ^= 1 << free
        self.open -= 1
        return number


def cut(length: int, capacity: int) -> list[int]:
    """Bounds of a document's pieces: all full but the first, which takes the rest."""
    return [0, *range(length % capacity or min(length, capacity), length + 1, capacity)]


def pack(documents: DataFrame, capacity: int = 1024, end_id: int = 2,
         tokenizer_dir: str | None = None, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``capacity`` tokens.

    ``documents`` has doc_id and text; other columns are not read. A document's tokens are
    those of byte_bpe_50k in ``tokenizer_dir`` (by default the folder named by
    TOKENIZER_DIR), its added tokens included, and ``end_id``; a null or empty text has only
    the latter. Documents longer than a sequence are cut.

    Returns doc_id, piece (from 0), start (tokens of the document before it), length, ids
    (little-endian unsigned 32-bit), sequence_id and offset; pieces of a sequence follow
    each other without a gap. Each task packs what it reads in one pass, with no shuffle and
    at most ``open_sequences`` open, and a repeated task gives the same result.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = BytePairs(path)
        sequences = OpenSequences(capacity, open_sequences)
        first_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encoding.encode(text or ""), end_id], dtype="<u4")
                bounds = cut(len(ids), capacity)
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    number, offset = sequences.place(end - start)
                    rows.append((row, piece, start, end - start, ids[start:end].tobytes(),
                                 first_id + number, offset))
            if rows:
                owners, *columns = zip(*rows)
                doc_ids = batch.column("doc_id").take(pa.array(owners))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, *(pa.array(column, field.type) for column, field
                                in zip(columns, list(PIECE)[1:]))], schema=PIECE)

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        packed, SCHEMA)
