"""Byte-level BPE token ids of texts, fast enough for whole corpora.

The ids are those of the ``tokenizers`` library for the given file, computed by
``tiktoken`` from the same vocabulary, which is several times faster.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4

# How a text is cut into the pieces that are merged on their own.  The last white space before a
# word belongs to the word, which takes a lookahead; texts without two white spaces in a row get
# the same pieces from the faster pattern without it.
_PIECES = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_ALL_PIECES = _PIECES.removesuffix(r"|\s+") + r"|\s+(?!\S)|\s+"
_SPACES = re.compile(r"\s\s")


def default_tokenizer() -> str:
    """The 50k byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenIds:
    """Encoder for one tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): n
                 for token, n in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
        self.plain, self.spaced = (tiktoken.Encoding("file", pat_str=p, mergeable_ranks=ranks, special_tokens={})
                                   for p in (_PIECES, _ALL_PIECES))
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` as unsigned little-endian 32-bit numbers; no special tokens are added."""
        if self.special.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = (self.spaced if _SPACES.search(text) else self.plain).encode_to_numpy(text, disallowed_special=())
        return np.asarray(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder for ``path``, kept for the life of the worker process."""
    return TokenIds(path)
