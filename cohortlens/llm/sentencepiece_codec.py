"""SentencePiece encoding and decoding of whole batches with numpy.

Texts are split into words; each distinct word of a batch is segmented once, and words of
equal length advance together. Pieces are found by probing the sorted hashes of the
vocabulary with the hashes of substrings.

Unigram models are segmented by the Viterbi algorithm. Models trained by byte-pair merges
have no segmentation score to maximise, so for them the merges are replayed; both give the
ids of the SentencePiece library.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_file

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
BATCH_CHARS = 4 << 20        # of texts that are split into words at a time
ROWS_AT_ONCE = 1000
LONG_WORD = 200              # characters from which words are merged one by one
UNKNOWN_PENALTY = 10.0       # below the lowest score, for a character that is no piece


class Codec:
    """A SentencePiece model read from its serialised form."""

    def __init__(self, serialised: bytes) -> None:
        model = model_file.ModelProto.FromString(serialised)
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("models that rewrite characters or white space are not supported")
        kinds = model_file.ModelProto.SentencePiece
        usable = [i for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        texts = [model.pieces[i].piece for i in usable]
        if any(re.search(f"[^{SPACE}]{SPACE}", text) for text in texts):
            raise ValueError("models with pieces across words are not supported")
        self.merges = model.trainer_spec.model_type == model_file.TrainerSpec.BPE
        self.prefix = SPACE if model.normalizer_spec.add_dummy_prefix else ""
        self.longest = max(map(len, texts))
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        bytes_ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.byte_ids = [bytes_ids[f"<0x{b:02X}>"] for b in range(256)] if bytes_ids else None
        self.spelling = [p.piece.encode() for p in model.pieces]
        for value, at in enumerate(self.byte_ids or []):
            self.spelling[at] = bytes([value])
        for i, piece in enumerate(model.pieces):
            if piece.type in (kinds.CONTROL, kinds.UNKNOWN):
                self.spelling[i] = b"" if piece.type == kinds.CONTROL else " ⁇ ".encode()
        self.score_of = {model.pieces[i].piece: model.pieces[i].score for i in usable}
        lengths = np.array(list(map(len, texts)))
        keys = np.zeros(len(texts), dtype=np.uint64)
        for length in np.unique(lengths):
            group = np.flatnonzero(lengths == length)
            keys[group] = _prefix_hashes(_code_points([texts[i] for i in group]))[:, -1]
        order = np.argsort(keys)
        self.keys, self.ids, self.lengths = keys[order], np.array(usable)[order], lengths[order]
        self.scores = np.array([model.pieces[i].score for i in usable])[order]

    def find(self, hashes: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray,
             ) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the pieces that substrings spell; minus infinity and -1 for none.

        A row of ``hashes`` has the prefix hashes of one word; ``starts`` and ``ends`` are
        positions in the word of ``rows``.
        """
        key = hashes[rows, ends] - hashes[rows, starts] * _powers(hashes.shape[1])[ends - starts]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        same = (self.keys[at] == key) & (self.lengths[at] == ends - starts)
        return np.where(same, self.scores[at], -np.inf), np.where(same, self.ids[at], -1)

    def _viterbi(self, hashes: np.ndarray) -> np.ndarray:
        """Bounds of the pieces with the highest total score, for words of equal length."""
        words, length = hashes.shape[0], hashes.shape[1] - 1
        best = np.zeros((words, length + 1))
        back = np.zeros((words, length + 1), dtype=np.int64)
        rows = np.arange(words)
        unknown = self.scores.min() - UNKNOWN_PENALTY
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.longest), end)
            scores = self.find(hashes, rows[:, None], starts, np.array(end))[0]
            scores[:, -1] = np.where(np.isinf(scores[:, -1]), unknown, scores[:, -1])
            totals = best[:, starts] + scores
            chosen = totals.argmax(axis=1)
            back[:, end], best[:, end] = starts[chosen], totals[rows, chosen]
        bounds = np.zeros((words, length + 1), dtype=bool)
        at = np.full(words, length)
        while at.any():
            bounds[rows, at] = True
            at = back[rows, at]
        bounds[:, 0] = True
        return bounds

    def _merge(self, hashes: np.ndarray) -> np.ndarray:
        """Bounds left when the best-scoring pair of neighbours is merged until none is a piece."""
        words, length = hashes.shape[0], hashes.shape[1] - 1
        left = np.zeros((words, length + 1), dtype=bool)
        rows = np.arange(words)
        bounds = np.tile(np.arange(length + 1), (words, 1))
        scores = self.find(hashes, rows[:, None], bounds[:, :-2], bounds[:, 2:])[0]
        while scores.shape[1]:
            at = scores.argmax(axis=1)
            more = scores[np.arange(len(rows)), at] > -np.inf
            left[rows[~more, None], bounds[~more]] = True
            rows, bounds, scores, at = rows[more], bounds[more], scores[more], at[more]
            if not len(rows):
                return left
            here = np.arange(len(rows))
            stays = np.ones(bounds.shape, dtype=bool)
            stays[here, at + 1] = False
            bounds = bounds[stays].reshape(len(rows), -1)
            scores = scores[stays[:, 1:-1]].reshape(len(rows), -1)
            if scores.shape[1]:
                for near in (np.maximum(at - 1, 0), np.minimum(at, scores.shape[1] - 1)):
                    scores[here, near] = self.find(hashes, rows, bounds[here, near],
                                                   bounds[here, near + 2])[0]
        left[rows[:, None], bounds] = True
        return left

    def _merge_long(self, word: str) -> np.ndarray:
        """What :meth:`_merge` gives for one word, in a time that grows little faster than its length."""
        length = len(word)
        after, before = list(range(1, length + 2)), list(range(-1, length))     # bounds next to each bound
        queue: list[tuple[float, int, int]] = []

        def offer(start: int) -> None:
            end = after[after[start]] if after[start] < length else length + 1
            score = self.score_of.get(word[start:end]) if end <= min(length, start + self.longest) else None
            if score is not None:
                heapq.heappush(queue, (-score, start, end))

        for start in range(length - 1):
            offer(start)
        merged = bytearray(length + 1)
        while queue:
            _, start, end = heapq.heappop(queue)
            middle = after[start]
            if merged[start] or middle >= end or after[middle] != end:
                continue         # one of the pair was merged with another meanwhile
            merged[middle] = 1
            after[start], before[end] = end, start
            if start:
                offer(before[start])
            if end < length:
                offer(start)
        return ~np.frombuffer(merged, dtype=bool)[None]

    def _bounds(self, words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Bounds of the pieces of words of equal length, a row for each."""
        if not self.merges:
            return self._viterbi(hashes)
        if hashes.shape[1] > LONG_WORD:
            return np.concatenate([self._merge_long(word) for word in words])
        return self._merge(hashes)

    def segment(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all words in one array, and where each word's begin and how many they are."""
        begins, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        parts, total = [], 0
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            group = np.flatnonzero(lengths == length)
            points = _code_points(words[group])
            hashes = _prefix_hashes(points)
            bounds = self._bounds(words[group], hashes)
            rows, starts = np.nonzero(bounds[:, :-1])
            ids = self.find(hashes, rows, starts, np.nonzero(bounds[:, 1:])[1] + 1)[1]
            ids, rows = self._spelled(ids, rows, points[rows, starts])
            sizes[group] = np.bincount(rows, minlength=len(group))
            begins[group] = total + np.cumsum(sizes[group]) - sizes[group]
            parts.append(ids.astype(np.int32))
            total += len(ids)
        return np.concatenate([np.zeros(0, np.int32), *parts]), begins, sizes

    def _spelled(self, ids: np.ndarray, rows: np.ndarray, points: np.ndarray,
                 ) -> tuple[np.ndarray, np.ndarray]:
        """Replaces characters that are no piece by their bytes, or a run of them by one id."""
        missing = np.flatnonzero(ids < 0)
        if not len(missing):
            return ids, rows
        if self.byte_ids:
            spelled = [chr(point).encode(errors="replace") for point in points[missing]]
        else:
            follows = (ids[missing - 1] < 0) & (rows[missing - 1] == rows[missing]) & (missing > 0)
            spelled = [b"" if follow else b"?" for follow in follows]
        counts = np.ones(len(ids), dtype=np.int64)
        counts[missing] = list(map(len, spelled))
        full, rows = np.repeat(ids, counts), np.repeat(rows, counts)
        full[full < 0] = ([self.byte_ids[b] for b in b"".join(spelled)] if self.byte_ids
                          else self.unknown)
        return full, rows

    def encode(self, texts: pd.Series) -> list[np.ndarray]:
        """Ids of each text; empty for null and empty ones."""
        words, counts = [], []
        for text in texts:
            found = WORD.findall(self.prefix + text.replace(" ", SPACE)) if text else []
            words += found
            counts.append(len(found))
        if not words:
            return [np.zeros(0, np.int32)] * len(texts)
        places, distinct = pd.factorize(np.array(words, dtype=object))
        ids, begins, sizes = self.segment(distinct)
        sizes = sizes[places]
        ends = np.cumsum(sizes)
        gathered = ids[np.repeat(begins[places] - ends + sizes, sizes) + np.arange(sizes.sum())]
        last_words = np.cumsum(counts)
        return np.split(gathered, np.concatenate([[0], ends])[last_words[:-1]])

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join([self.spelling[i] for i in ids]).decode(errors="replace").replace(SPACE, " ")
        return text[1:] if self.prefix and text.startswith(" ") else text


def _code_points(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), -1)


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, BASE)
    powers[0] = 1
    return np.cumprod(powers)


def _prefix_hashes(points: np.ndarray) -> np.ndarray:
    """Polynomial hash of each prefix of every row, from the empty one on."""
    hashes = np.zeros((len(points), points.shape[1] + 1), dtype=np.uint64)
    for k in range(points.shape[1]):
        hashes[:, k + 1] = hashes[:, k] * BASE + points[:, k] + np.uint64(1)
    return hashes


@lru_cache(maxsize=2)
def _codec(serialised: bytes) -> Codec:
    return Codec(serialised)


def encoded(text: Column, serialised: bytes) -> Column:
    """Piece ids of each text as an array; empty for empty texts and null ones."""
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        codec, ids = _codec(serialised), []
        sizes = texts.str.len().fillna(0).cumsum() // BATCH_CHARS
        for _, batch in texts.groupby(sizes.to_numpy()):
            ids += codec.encode(batch)
        return pd.Series(ids, dtype=object)

    return encode(text)


def decoded(ids: Column, serialised: bytes) -> Column:
    """The text that piece ids spell; null for null.

    Decoding an encoded text returns it unchanged, but that U+2581 comes back as a space.
    """
    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(_codec(serialised).decode, na_action="ignore")

    return decode(ids)


def encode_and_verify(documents: DataFrame, serialised: bytes) -> DataFrame:
    """(doc_id, ids, same_text): piece ids of each text, and whether they decode to it.

    Texts are encoded once and a bounded number at a time, so memory does not grow with the
    batches that Spark sends. Null texts have no ids, as empty ones; repeated rows give a row
    each, and an empty table an empty result.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(serialised)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = pd.Series(part.column("text").to_pylist(), dtype=object)
                ids = codec.encode(texts)
                same = [codec.decode(one) == (text or "") for one, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(same)],
                    names=["doc_id", "ids", "same_text"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        coded, "doc_id bigint, ids array<int>, same_text boolean")
