"""Byte-level BPE encoding of texts of any length."""

from __future__ import annotations

import base64
import json
import re

import tiktoken
from tokenizers import Tokenizer

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
LONG_SPACE = 100_000         # characters of white space in a row that the fast encoder is spared
SPACES = re.compile(r"\s{1000,}+")


class BytePairs:
    """The encoding of two files named ``path`` and an ending.

    The .tiktoken file has a base64 token and its id on each line; the .json file has the same
    vocabulary for the ``tokenizers`` library, and the added tokens. Both libraries give the same
    ids. The first is several times faster but fails on very long white space, which it splits by
    backtracking; texts that hold such are left to the second.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        with open(f"{path}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(f"{path}.json", encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.spelling = [b""] * (1 + max([*ranks.values(), *added.values()]))
        for token, rank in ranks.items():
            self.spelling[rank] = token
        self.thorough: Tokenizer | None = None

    def encode(self, text: str, added_tokens: bool = True) -> list[int]:
        """Ids of a text; with ``added_tokens``, their names in the text become single ids."""
        if len(text) < LONG_SPACE or all(
                run.end() - run.start() < LONG_SPACE for run in SPACES.finditer(text)):
            if added_tokens:
                return self.fast.encode(text, allowed_special="all")
            return self.fast.encode_ordinary(text)
        if self.thorough is None:
            self.thorough = Tokenizer.from_file(f"{self.path}.json")
        self.thorough.encode_special_tokens = not added_tokens
        return self.thorough.encode(text, add_special_tokens=False).ids
