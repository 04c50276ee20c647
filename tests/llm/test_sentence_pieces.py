import random
import struct

import pytest

from cinelytics.llm import sentence_pieces as sp
from tests.llm.conftest import documents


@pytest.fixture(scope="module")
def codec():
    return sp.PieceCodec(sp.default_model())


def test_texts_match_the_library(codec):
    """Invented texts of spaces, markers, control characters, other scripts and names of special pieces."""
    rng = random.Random(1)
    texts = ["".join(rng.choices(["▁", " ", "a", "b", "the", "\n", "\t", "\x00", "é", "漢", "<s>", "</s>", "'", "　", "ﬁ",
                                  "\U0001F600"], k=rng.randrange(14))) for _ in range(5000)]
    ids = codec.encode(texts)
    expected = codec.model.encode(texts)
    assert codec.by_word and [list(struct.unpack(f"<{len(row) // 4}I", row)) for row in ids] == expected
    assert codec.decode(ids) == [codec.model.decode(row) for row in expected]


def test_any_ids_decode_as_in_the_library(codec):
    rng = random.Random(2)
    size = codec.model.vocab_size()
    rows = [[rng.choice([0, 1, 2, 259, 28705, rng.randrange(3, 259), rng.randrange(size)]) for _ in range(rng.randrange(7))]
            for _ in range(5000)]
    assert codec.decode([struct.pack(f"<{len(r)}I", *r) for r in rows]) == [codec.model.decode(r) for r in rows]


def test_results_do_not_depend_on_the_batch(codec, monkeypatch):
    texts = ["", *(f"word{k} and word{k % 7}" + " " * (k % 3) for k in range(300)), "", " ", ""]
    before = codec.encode(texts)
    assert [codec.encode([t])[0] for t in texts] == before
    monkeypatch.setattr(codec, "by_word", False)
    assert codec.encode(texts) == before


def test_odd_rows(spark, odd_docs, no_docs, codec):
    encoded = sp.encode(odd_docs, sp.default_model())
    rows = sp.decode(encoded.selectExpr("*", "'x' as decoded", "1 as text"), sp.default_model()).toPandas()
    texts = odd_docs.toPandas()
    assert rows.columns.tolist() == ["doc_id", "text", "ids", "decoded"]
    assert sorted(rows.decoded) == sorted(texts.text.fillna(""))
    assert {bytes(r) for r in rows[rows.doc_id.isin([1, 2])].ids} == {struct.pack("<2I", 1, 2)}
    bare = sp.encode(documents(spark, ["a b"]), sp.default_model(), begin=False, end=False).first()
    assert list(struct.unpack("<2I", bare.ids)) == codec.model.encode("a b")
    assert sp.decode(sp.encode(no_docs, sp.default_model()), sp.default_model()).count() == 0
