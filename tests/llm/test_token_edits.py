import random

from pyspark.sql import functions as F

from cinelytics.llm import token_edits as e
from cinelytics.llm.tokens import default_tokenizer

COUNT = e._counter(default_tokenizer())


def test_random_edits_match_counting_anew():
    rng = random.Random(6)
    words = ["the", "it's", "\n", "", "été", "x" * 30, "1234", "!?", " ", "\t", "長い文。「次」、", "a\n\nb", "it.'s(x)"]
    for _ in range(40):
        text = " ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 400, 3000])))
        leaves = e.cut(text)
        assert "".join(leaves) == text
        tree = e.TokenTree(leaves, [COUNT(x) for x in leaves], COUNT)
        for _ in range(10):
            start, length = rng.randint(-3, len(text) + 3), rng.choice([0, 1, 7, 300, 4000])
            new = " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 2, 900])))
            tree.replace(start, length, new)
            start = min(max(start, 0), len(text))
            text = text[:start] + new + text[start + length:]
            assert "".join(tree.leaves) == text and tree.tokens[1] == COUNT(text) and tree.chars[1] == len(text)


def test_small_edit_encodes_little():
    text = "some words of a long text " * 4000
    leaves = e.cut(text)
    tree = e.TokenTree(leaves, [COUNT(x) for x in leaves], COUNT)
    tree.replace(50_000, 5, "other")
    assert tree.encoded < 3 * e.LEAF_CHARS


def test_small_edit_encodes_little_without_spaces():
    for text in ["とても長い文章です。次の文、" * 5000, "word\n" * 20_000]:
        leaves = e.cut(text)
        tree = e.TokenTree(leaves, [COUNT(x) for x in leaves], COUNT)
        tree.replace(50_000, 5, "別の")
        assert tree.encoded < 3 * e.LEAF_CHARS
        assert tree.tokens[1] == COUNT(text[:50_000] + "別の" + text[50_005:])


def test_odd_rows_and_repeated_editing(odd_docs, no_docs):
    edits = F.expr(f"case when doc_id = 8 then null else cast(from_json("
                   f"'[{{\"start\": 3, \"length\": 2, \"text\": \"xy z\"}}, null, {{}}]', '{e.EDITS}') as {e.EDITS}) end")
    trees = e.token_trees(odd_docs, default_tokenizer())
    once = e.apply_edits(trees.withColumn("edits", edits), default_tokenizer())
    twice = e.apply_edits(once.withColumn("edits", edits), default_tokenizer()).toPandas()
    assert len(twice) == odd_docs.count()
    assert twice.edited_tokens.tolist() == [COUNT(t) for t in twice.text]
    assert twice.set_index("doc_id").text[8] == "a" and twice.set_index("doc_id").text[1] == "xy xy z"
    assert e.apply_edits(e.token_trees(no_docs, default_tokenizer()).withColumn("edits", edits), default_tokenizer()).count() == 0
