"""SentencePiece ids of texts and texts of ids, each distinct marked word worked out once.

The library turns every space into a marker and puts one before the text.  When
no piece of the model has a marker behind another character, no piece crosses
from one marked word into the next, so the ids of a text are those of its
marked words one after another.  The distinct words of about ``WORK_BYTES`` of
text form a table: the library sees each of them once, and ids are joined by
position from the table.  Decoding joins the texts of the pieces in the same way.

A table for the whole corpus would grow with it, and every word would have to be
shuffled to it and back, for little gain: most words come again within a table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cinelytics.llm.batches import in_pieces
from cinelytics.runtime import ensure_package

MARKER = "▁"
WORK_BYTES = 8_000_000


def default_model() -> str:
    """The 32k model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _joined(values: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries ``which`` of a table one after another, and where each ends, from 0 on.

    The table holds its entries in ``values`` without gaps, each of its size.
    """
    starts, sizes = (np.cumsum(sizes) - sizes)[which], sizes[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)], ends


class PieceCodec:
    """Encoder and decoder for one model file; ids are unsigned little-endian 32-bit numbers."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        numbers = range(self.model.vocab_size())
        pieces = [self.model.id_to_piece(n) for n in numbers]
        # Words can be taken apart only if the model also keeps every character as it is.
        probe = "  a  BÅﬁ \t "
        self.by_word = (not any(MARKER in p.lstrip(MARKER) for p in pieces)
                        and self.model.decode(self.model.encode(probe)) == probe)
        # What each id adds to a text; a piece of one byte may be a part of a character.
        self.silent = np.array([self.model.is_control(n) for n in numbers])
        self.marked = np.array([p.startswith(MARKER) for p in pieces])
        texts = [b"" if self.silent[n] else bytes([int(p[1:-1], 16)]) if self.model.is_byte(n)
                 else self.model.decode([n]).encode() if self.model.is_unknown(n) else p.replace(MARKER, " ").encode()
                 for n, p in zip(numbers, pieces)]
        self.sizes = np.array([len(t) for t in texts])
        self.octets = np.frombuffer(b"".join(texts), dtype=np.uint8)

    def _marked_words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The marked words of all texts one after another, and where each text's words end."""
        marked = [(" " + text.replace(MARKER, " ")).encode() if text else b"" for text in texts]
        data = np.frombuffer(b"".join(marked), dtype=np.uint8)
        space = data == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        ends = np.cumsum([len(text) for text in marked])
        first[ends[:-1][ends[:-1] < len(data)]] = True
        starts = np.append(np.flatnonzero(first), len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        return words, np.searchsorted(starts, ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if not self.by_word:
            return [np.array(ids, dtype="<u4").tobytes() for ids in self.model.encode(texts, num_threads=1)]
        words, ends = self._marked_words(texts)
        table = words.dictionary_encode()
        # The library puts the first marker back, but not before an empty text.
        marker = [self.model.piece_to_id(MARKER)]
        known = [ids or marker for ids in self.model.encode(
            [word[1:].decode() for word in table.dictionary.to_pylist()], num_threads=1)]
        sizes = np.array([len(ids) for ids in known], dtype=np.int64)
        ids, after = _joined(np.fromiter(chain.from_iterable(known), dtype="<u4"), sizes, table.indices.to_numpy())
        cuts = after[ends].tolist()
        return [ids[lo:hi].tobytes() for lo, hi in zip([0, *cuts], cuts)]

    def decode(self, rows: list[bytes]) -> list[str]:
        """The text of each row of ids, as the library's ``decode`` gives it."""
        ids = np.frombuffer(b"".join(rows), dtype="<u4")
        joined, after = _joined(self.octets, self.sizes, ids)
        octets = joined.tobytes()
        edges = np.cumsum([0, *(len(row) // 4 for row in rows)])
        cuts = after[edges].tolist()
        texts = []
        for row, lo, hi in zip(rows, cuts, cuts[1:]):
            numbers = np.frombuffer(row, dtype="<u4")
            heard = np.flatnonzero(~self.silent[numbers])
            text = None
            if self.by_word and (not len(heard) or heard[-1] - heard[0] < len(heard)):
                try:
                    text = octets[lo:hi].decode()
                except UnicodeDecodeError:
                    pass
            if text is None:  # bytes that form no character, or that another id may keep apart
                text = self.model.decode(numbers.tolist())
            elif text and self.marked[numbers[heard[0]]]:  # the library drops the first marker
                text = text[1:]
            texts.append(text)
        return texts


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec for ``path``, kept for the life of the worker process."""
    return PieceCodec(path)


def _mapped(rows: DataFrame, source: str, target: str, kind: str, work: Callable[[list], list]) -> DataFrame:
    """``rows`` with the last column, ``source``, replaced by ``target``."""
    ensure_package(rows.sparkSession)
    schema = rows.drop(source).schema.add(target, kind)
    arrow = pa.binary() if kind == "binary" else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, source, WORK_BYTES):
            *kept, values = batch.columns
            yield pa.record_batch([*kept, pa.array(work(values.to_pylist()), arrow)], names=schema.names)

    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, model: str, begin: bool = True, end: bool = True) -> DataFrame:
    """``doc_id, ids`` of every row of ``docs``: all ids of its text, with begin and end ids on request.

    ``ids`` holds unsigned little-endian 32-bit numbers.  Null and empty texts
    have no ids but those two.  Repeated rows are kept, other columns ignored.
    """
    def work(texts: list[str | None]) -> list[bytes]:
        pieces = codec(model)
        first, last = (np.array([n] if wanted else [], dtype="<u4").tobytes()
                       for n, wanted in ((pieces.model.bos_id(), begin), (pieces.model.eos_id(), end)))
        return [first + ids + last for ids in pieces.encode([text or "" for text in texts])]

    return _mapped(docs.select("doc_id", "text"), "text", "ids", "binary", work)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with its column ``ids`` last, and after it ``decoded``, the text of the ids.

    Null ids give an empty text.  A column ``decoded`` that is there already is replaced.
    """
    rows = encoded.select(*(F.col(f"`{c}`") for c in encoded.columns if c not in ("ids", "decoded")),
                          "ids", F.col("ids").alias("source"))
    return _mapped(rows, "source", "decoded", "string",
                   lambda ids: codec(model).decode([row or b"" for row in ids]))
