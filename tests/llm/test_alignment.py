"""Token groups and links against a plain version."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from cohortlens.llm.byte_pairs import BytePairs

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def plain_alignment(texts):
    """Groups found by walking over both sequences, links by trying all pairs of each group."""
    a = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    # Byte-level spelling: printable bytes stand for themselves, the others for characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(value): value for value in shown} | {
        chr(256 + k): value for k, value in enumerate(v for v in range(256) if v not in shown)}
    groups = []
    for text in texts:
        whole, own = f" {text}".encode(), []
        if text:
            a_ids = a.encode(f" {text}", add_special_tokens=False).ids
            b_ids = b.encode(text)
            a_bytes = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
            b_bytes = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i)
                       else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
            if b"".join(a_bytes) == b"".join(b_bytes) == whole:
                i = j = a_end = b_end = 0
                while i < len(a_ids):
                    left, right = i, j
                    while i == left or a_end != b_end:
                        if a_end <= b_end:
                            a_end, i = a_end + len(a_bytes[i]), i + 1
                        else:
                            b_end, j = b_end + len(b_bytes[j]), j + 1
                    own.append((a_ids[left:i], b_ids[right:j]))
        groups.append(own)
    counts = Counter(pair for own in groups for pair in {(x, y) for g in own for x in g[0] for y in g[1]})
    highest = defaultdict(int)
    for (x, _), count in counts.items():
        highest[x] = max(highest[x], count)
    rows = []
    for own in groups:
        links = [(x, y) for g in own for x in g[0] for y in g[1]]
        printed = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in own)
        rows.append((sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(links),
                     sum(counts[pair] == highest[pair[0]] for pair in links), sum(counts[pair] for pair in links),
                     hashlib.sha256(printed.encode()).hexdigest() if own else ""))
    return rows


@pytest.mark.parametrize("space", [" ", "\n"])
def test_long_white_space_encodes_as_by_the_library(space):
    text = "a <|endoftext|>" + space * 3_000_000 + "b"
    library = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pairs = BytePairs(os.path.join(FOLDER, "byte_bpe_50k"))
    assert pairs.encode(text) == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = True
    assert pairs.encode(text, added_tokens=False) == library.encode(text, add_special_tokens=False).ids
