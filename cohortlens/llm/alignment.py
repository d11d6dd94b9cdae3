"""Alignment of two tokenizers over the same texts.

Both token sequences of a text cover the same bytes. Laid over each other as intervals, they fall
into groups wherever tokens of both end at one byte; tokens of one group say the same thing. Links
between tokens of a group, counted over the corpus, tell which token of one vocabulary stands for
which of the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.byte_pairs import BytePairs
from cohortlens.llm.stages import stored
from cohortlens.operators.relational import small_side

BATCH_CHARS = 1 << 20        # of the texts aligned at a time; a longer text is aligned alone
MARK = "▁"                   # a space in the pieces' spelling
ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()),
    ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def interval_groups(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number of the group of each interval: a new one begins where none before reaches further."""
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(start[order][1:] >= reached[:-1])
    return groups


class Aligner:
    """Two tokenizers, A and B, and the groups that their tokens form."""

    def __init__(self, byte_pairs_path: str, pieces_path: str) -> None:
        self.a = BytePairs(byte_pairs_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        b_spelling = [
            bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
            else b"" if self.b.is_control(i) or self.b.is_unknown(i)
            else self.b.id_to_piece(i).replace(MARK, " ").encode() for i in range(self.b.vocab_size())]
        self.spelling = [self.a.spelling, b_spelling]
        self.lengths = [np.array(list(map(len, spelling))) for spelling in self.spelling]
        # Each id as text with what follows it: another of its group, or the end of its side.
        self.printed = [np.array([b"%d%s" % (i, mark) for i in range(len(spelling)) for mark in (b",", end)],
                                 dtype=object) for spelling, end in zip(self.spelling, (b"|", b";"))]

    def tokens(self, text: str | None) -> tuple[list[int], list[int]] | None:
        """Ids of A and B of a text behind a space; None if they don't spell exactly that."""
        if not text:
            return None
        whole = f" {text}"
        ids = self.a.encode(whole, added_tokens=False), self.b.encode(text)
        same = all(b"".join(map(spelling.__getitem__, own)) == whole.encode()
                   for own, spelling in zip(ids, self.spelling))
        return ids if same else None

    def align(self, texts: list[str | None]) -> dict[str, list]:
        """Columns of :data:`ALIGNED` but doc_id, a value for each text."""
        found = [self.tokens(text) for text in texts]
        usable = [i for i, own in enumerate(found) if own]
        columns = {"n_a": [0] * len(texts), "n_b": [0] * len(texts), "n_groups": [0] * len(texts),
                   "n_links": [0] * len(texts), "groups_sha256": [""] * len(texts),
                   "pairs": [[]] * len(texts), "times": [[]] * len(texts)}
        if not usable:
            return columns
        sizes = [np.array([len(found[i][side]) for i in usable]) for side in (0, 1)]
        ids = [np.fromiter((token for i in usable for token in found[i][side]), np.int64, sizes[side].sum())
               for side in (0, 1)]
        ends = [np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids)]
        starts = [end - lengths[own] for end, lengths, own in zip(ends, self.lengths, ids)]
        # Texts follow each other on one line of bytes; no group spans two of them.
        groups = np.split(interval_groups(np.concatenate(starts), np.concatenate(ends)), [len(ids[0])])
        texts_end = [np.cumsum(size) for size in sizes]
        last_group = groups[0][texts_end[0] - 1]
        n_groups = np.diff(last_group, prepend=-1)
        members = [np.bincount(own, minlength=last_group[-1] + 1) for own in groups]
        n_links = np.add.reduceat(members[0] * members[1], last_group - n_groups + 1)
        printed = self._printed(ids, groups, members)
        pairs, times, pairs_end = self._links(ids, groups, np.repeat(np.arange(len(usable)), n_groups))
        bounds = zip(accumulate((sizes[0] + sizes[1]).tolist(), initial=0), accumulate((sizes[0] + sizes[1]).tolist()))
        for k, (i, (start, end)) in enumerate(zip(usable, bounds)):
            own = slice(pairs_end[k - 1] if k else 0, pairs_end[k])
            columns["n_a"][i], columns["n_b"][i] = int(sizes[0][k]), int(sizes[1][k])
            columns["n_groups"][i], columns["n_links"][i] = int(n_groups[k]), int(n_links[k])
            columns["groups_sha256"][i] = hashlib.sha256(b"".join(printed[start:end])[:-1]).hexdigest()
            columns["pairs"][i], columns["times"][i] = pairs[own], times[own]
        return columns

    def _printed(self, ids: list[np.ndarray], groups: list[np.ndarray], members: list[np.ndarray]) -> list[bytes]:
        """All ids in the order of their groups, A's before B's, as text with separators."""
        before = [np.cumsum(own) for own in members]
        places = (np.arange(len(ids[0])) + (before[1] - members[1])[groups[0]],
                  np.arange(len(ids[1])) + before[0][groups[1]])
        printed = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
        for place, own, group, printable in zip(places, ids, groups, self.printed):
            printed[place] = printable[2 * own + (np.diff(group, append=-1) != 0)]
        return printed.tolist()

    def _links(self, ids: list[np.ndarray], groups: list[np.ndarray], text_of: np.ndarray,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct id pairs of each text, how often each is linked, and where each text's end."""
        widths = [len(spelling) for spelling in self.spelling]
        keys, counts = zip(*(np.unique(group * width + own, return_counts=True)
                             for own, group, width in zip(ids, groups, widths)))
        (a_group, a), (b_group, b) = (np.divmod(key, width) for key, width in zip(keys, widths))
        per_group = np.bincount(b_group, minlength=len(text_of))
        first = np.cumsum(per_group) - per_group
        repeats = per_group[a_group]
        left = np.repeat(np.arange(len(a)), repeats)
        right = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + first[a_group[left]]
        link = (text_of[a_group[left]] * widths[0] + a[left]) * widths[1] + b[right]
        order = np.argsort(link)
        link, begins = np.unique(link[order], return_index=True)
        times = np.add.reduceat((counts[0][left] * counts[1][right])[order], begins)
        text, pairs = np.divmod(link, widths[0] * widths[1])
        return pairs, times, np.searchsorted(text, np.arange(text_of[-1] + 1), side="right")


def align(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of byte_bpe_50k (A) and of piece_bpe_32k (B) match in every document.

    ``documents`` has doc_id and text; other columns are not read. ``tokenizer_dir`` holds both
    tokenizers, by default the folder named by TOKENIZER_DIR. Names of special tokens in a text
    are plain text. Texts that are null, empty or not spelt by both exactly, as those that hold
    U+2581, have zeros and an empty digest. Every row counts as a document, repeated ones too.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of an A and a B token of one
    group), n_best (links whose ids are linked in as many documents as any that the A id has),
    count_sum (over the links, the number of documents that link the same ids) and groups_sha256
    (of the ids of all groups, as ``a1,a2|b1;a3|b2,b3``).

    Documents are encoded once. Links are kept as distinct pairs of ids for each document; the
    table of all pairs is broadcast to them where it is small, else joined.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k"), os.path.join(folder, "piece_bpe_32k.model")
    b_ids = sentencepiece.SentencePieceProcessor(model_file=paths[1]).vocab_size()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*paths)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            size = start = 0
            for end, text in enumerate([*texts, None], start=0):
                if end > start and (end == len(texts) or size + len(text or "") > BATCH_CHARS):
                    columns = {"doc_id": batch.column("doc_id").slice(start, end - start)} | aligner.align(texts[start:end])
                    yield pa.RecordBatch.from_pydict(columns, schema=ALIGNED)
                    size, start = 0, end
                size += len(text or "")

    kinds = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
             "groups_sha256 string, pairs array<bigint>, times array<bigint>")
    coded = stored(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                   .mapInArrow(aligned, kinds).withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counted = coded.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    # An A id is linked to at most as many ids as B has.
    of_a_id = Window.partitionBy(F.floor(F.col("pair") / b_ids))
    counts = stored(counted.withColumn("best", F.col("documents") == F.max("documents").over(of_a_id)), "linked-ids")
    links = coded.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(small_side(counts), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return coded.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")], "groups_sha256")
