"""Token ids of texts by a byte-level BPE vocabulary, looked up word by word."""

from __future__ import annotations

import base64
import os
import re

import numpy as np

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


#: White space too long for the pattern's engine, up to its last character: that one belongs to what follows.
LONG_SPACE = re.compile(r"(\s{1000,})(?=\s\S)|(\s{1000,})$")

#: The mark between documents that the vocabulary knows as a single token.
END_MARK = {"<|endoftext|>": 50256}


class _NotAlone(Exception):
    """A part of a text that cannot be tokenised without its neighbours."""


class TokenIds(dict):
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    The pattern never joins a space to what stands before it.  So a text may be cut
    before every single space between two other characters, and the ids of each part
    are kept for its next use.  A text with longer white space around a space is
    tokenised in one go.  The table is emptied when full; that costs time only.

    ``marks`` are strings with an id of their own, wherever they stand in a text.
    """

    def __init__(self, ranks_file: str, most: int = 300_000, marks: dict[str, int] | None = None):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.most = most
        self.marks = list((marks or {}).items())

    def whole(self, text: str) -> bytes:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text) if len(text) > 1000 else ():
            ids += self.coder.encode_ordinary(text[at: space.start()])
            ids += self.coder._encode_single_piece(space.group())
            at = space.end()
        return np.array(ids + self.coder.encode_ordinary(text[at:]), "<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise _NotAlone
        if len(self) >= self.most:
            self.clear()
        ids = self[part] = self.whole(" " + part)
        return ids

    def of(self, text: str) -> bytes:
        for mark, number in self.marks:
            if mark in text:
                return np.uint32(number).astype("<u4").tobytes().join(map(self.of, text.split(mark)))
        first, *rest = text.split(" ")
        if rest and (not first or first[-1].isspace()):
            return self.whole(text)
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, rest))
        except _NotAlone:
            return self.whole(text)
