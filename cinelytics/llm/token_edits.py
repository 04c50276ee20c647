"""Token counts that follow edits without encoding whole documents again.

A document is kept as a segment tree.  Its leaves are stretches of text that
begin where byte-level BPE always starts a new piece: at white space after a
word, or at punctuation after a letter, which texts without spaces have too.
So the token counts of leaves add up to that of the text.  An edit
encodes the leaves it touches, and a neighbour only where the edit spoiled the
boundary to it, and then updates the sums on the way to the root.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.tokens import ID_BYTES, token_ids
from cinelytics.runtime import ensure_package

LEAF_CHARS = 256
EDITS = "array<struct<start:bigint,length:bigint,text:string>>"
# White space after anything else, or punctuation after a Latin, Cyrillic, Japanese, Chinese or Korean letter.
_PIECE_START = re.compile(
    r"(?<=\S)(?=[ \t\r\n])"
    r"|(?<=[A-Za-zÀ-ÖØ-öа-яА-Яぁ-ゖァ-ヺ一-龥가-힣])(?=[.,:;!?()\"、。，．：；！？「」『』（）・…])")
_TREE = "text string, leaf_chars array<int>, leaf_tokens array<int>"


def _starts_piece(before: str, after: str) -> bool:
    """Whether a new piece always starts between two texts that follow one another."""
    return bool(before and _PIECE_START.match(before[-1] + after[:1], 1))


def cut(text: str) -> list[str]:
    """The leaves of a text, each of at least ``LEAF_CHARS`` characters but the last."""
    leaves, start = [], 0
    while found := _PIECE_START.search(text, start + LEAF_CHARS):
        leaves.append(text[start:found.start()])
        start = found.start()
    return [*leaves, text[start:]]


class TokenTree:
    """Sums of characters and tokens over the leaves of one document."""

    def __init__(self, leaves: list[str], tokens: list[int], count: Callable[[str], int]):
        self.count = count
        self.encoded = 0  # characters encoded by edits
        self._grow(leaves, tokens)

    def _grow(self, leaves: list[str], tokens: list[int]) -> None:
        self.leaves = leaves
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.chars, self.tokens = ([0] * self.width + v + [0] * (self.width - len(v))
                                   for v in ([len(t) for t in leaves], tokens))
        for k in range(self.width - 1, 0, -1):
            self._add_up(k)

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _set(self, leaf: int, text: str) -> None:
        """Put ``text`` into a leaf and update the sums above it."""
        self.leaves[leaf] = text
        node = leaf + self.width
        self.chars[node], self.tokens[node] = len(text), self.count(text) if text else 0
        self.encoded += len(text)
        while node := node // 2:
            self._add_up(node)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, or the last one, and the place in it."""
        node = 1
        while node < self.width:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return min(node - self.width, len(self.leaves) - 1), at

    def replace(self, start: int, length: int, text: str) -> None:
        """Replace ``length`` characters from ``start`` on by ``text``; both are cut to the document."""
        start = min(max(start, 0), self.chars[1])
        (first, head), (last, tail) = self._find(start), self._find(min(start + max(length, 0), self.chars[1]))
        text = self.leaves[first][:head] + text + self.leaves[last][tail:]
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "")
        for leaf in range(last + 1, len(self.leaves)):  # take in following leaves up to a sound boundary
            after = self.leaves[leaf]
            if text and after and _starts_piece(text, after):
                break
            if after:
                text += after
                self._set(leaf, "")
        for leaf in range(first - 1, -1, -1):  # and preceding ones
            before = self.leaves[leaf]
            if before and _starts_piece(before, text):
                break
            if before:
                self._set(first, "")
                first, text = leaf, before + text
        parts = cut(text) if len(text) > 8 * LEAF_CHARS else [text]
        if len(parts) == 1:
            self._set(first, text)
        else:
            known = self.tokens[self.width:self.width + len(self.leaves)]
            self.encoded += len(text)
            self._grow(self.leaves[:first] + parts + self.leaves[first + 1:],
                       known[:first] + [self.count(p) for p in parts] + known[first + 1:])


def _counter(tokenizer: str) -> Callable[[str], int]:
    return lambda text: len(token_ids(tokenizer).encode(text)) // ID_BYTES


def token_trees(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, text`` and the characters and tokens of each leaf; a null text counts as empty."""
    ensure_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            leaves = [cut(t) for t in texts]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(texts, pa.string()),
                 pa.array([[len(x) for x in row] for row in leaves], pa.list_(pa.int32())),
                 pa.array([[count(x) for x in row] for row in leaves], pa.list_(pa.int32()))],
                names=["doc_id", "text", "leaf_chars", "leaf_tokens"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {_TREE}")


def apply_edits(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Apply each row's ``edits`` in order to its document.

    ``trees`` are the rows of :func:`token_trees` with a column ``edits`` of type
    ``EDITS``: places and lengths are in characters of the text as it then
    stands.  Returns rows of the same kind for the edited texts, with
    ``n_tokens`` before, ``edited_tokens`` after the edits and ``encoded_chars``,
    the number of characters that had to be encoded.  Null edits change nothing.
    """
    ensure_package(trees.sparkSession)

    def edited(text: str, chars: list[int], tokens: list[int], edits: list[dict] | None, count) -> tuple:
        leaves, at = [], 0
        for n in chars:
            leaves.append(text[at:at + n])
            at += n
        tree = TokenTree(leaves, tokens, count)
        before = tree.tokens[1]
        for e in edits or ():
            if e is not None:
                tree.replace(e["start"] or 0, e["length"] or 0, e["text"] or "")
        rest = [(t, tree.tokens[tree.width + k]) for k, t in enumerate(tree.leaves) if t] or [("", 0)]
        return ("".join(tree.leaves), [len(t) for t, _ in rest], [n for _, n in rest], before, tree.tokens[1],
                tree.encoded)

    names = ["text", "leaf_chars", "leaf_tokens", "n_tokens", "edited_tokens", "encoded_chars"]
    kinds = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer)
        for batch in batches:
            rows = [edited(*row, count) for row in zip(*(batch.column(c).to_pylist() for c in (
                "text", "leaf_chars", "leaf_tokens", "edits")))]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns, kinds)], names=["doc_id", *names])

    kind = dict(trees.dtypes)["doc_id"]
    rows = trees.select("doc_id", "text", "leaf_chars", "leaf_tokens", F.col("edits").cast(EDITS).alias("edits"))
    return rows.mapInArrow(run, f"doc_id {kind}, {_TREE}, n_tokens long, edited_tokens long, encoded_chars long")
