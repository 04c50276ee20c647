import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from cinelytics.llm import packing
from cinelytics.llm.tokens import TokenIds, default_tokenizer


def test_token_ids_match_the_library():
    path = default_tokenizer()
    mine, theirs = TokenIds(path), Tokenizer.from_file(path)
    for text in ["", " ", "Hello world, it's fine", "a  b\n\n c ", "x <|endoftext|> y", "été 日本語 \U0001F600 1234",
                 "tab\tnbsp  x", "trail  ", "'s 're don't"]:
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids


def sequences(rows):
    load, placed = defaultdict(int), Counter()
    for length, first, end, sequence, each, _ in rows:
        placed[length] += end - first
        for k in range(end - first):
            load[sequence + k // each] += length
    return load, placed


def test_plans_place_every_piece_once_within_capacity():
    rng = random.Random(2)
    for _ in range(150):
        counts = {rng.randint(1, 100): rng.randint(1, 40) for _ in range(rng.randint(1, 25))}
        load, placed = sequences(packing.plan(counts, 100, rng.randint(1, 12)))
        assert placed == Counter(counts) and max(load.values()) <= 100
        assert sorted(load) == list(range(len(load)))


def test_combinations_beat_packing_by_falling_length():
    # 51 + 26 + 23 and 27 + 27 + 23 + 23 fill every sequence; longest first puts 27 beside 51 and wastes the rest.
    load, _ = sequences(packing.plan({51: 60, 27: 60, 26: 60, 23: 120}, 100))
    alone = packing._Plan({51: 60, 27: 60, 26: 60, 23: 120}, 100)
    alone.best_fit()
    assert len(load) <= 92 < alone.sequences


def check_packed(rows, texts, capacity):
    path = default_tokenizer()
    ids = {k: [*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}
    by_sequence = defaultdict(list)
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_pack_odd_rows(spark, odd_docs, no_docs):
    rows = packing.pack(odd_docs.filter("doc_id is not null"), default_tokenizer(), capacity=512).collect()
    check_packed(rows, {r.doc_id: r.text for r in odd_docs.filter("doc_id is not null").collect()}, 512)
    long = sorted((r.piece, r.length) for r in rows if r.doc_id == 6)
    assert [p for p, _ in long] == list(range(len(long))) and {n for _, n in long[1:]} == {512}
    assert sum(r.doc_id == 4 for r in rows) == 2
    assert packing.pack(odd_docs, default_tokenizer()).filter("doc_id is null").count() == 1
    assert packing.pack(no_docs, default_tokenizer()).count() == 0


def test_pack_real_documents_close_to_the_bound(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = packing.pack(docs, default_tokenizer()).collect()
    n = check_packed(rows, {r.doc_id: r.text for r in docs.collect()}, 2048)
    assert n <= 1.02 * sum(r.length for r in rows) / 2048 + 1
