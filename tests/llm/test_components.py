import random

from cinelytics.llm import components as module
from cinelytics.llm.components import components


def expected(links):
    home = {}
    for a, b in links:
        one, two = home.get(a, {a}), home.get(b, {b})
        both = one | two
        for x in both:
            home[x] = both
    return {frozenset(v) for v in home.values()}


def found(spark, links):
    groups = {}
    for r in components(spark.createDataFrame(links, "a long, b long")).collect():
        groups.setdefault(r.root, set()).add(r.node)
    return {frozenset(v) for v in groups.values()}


def test_chain_star_and_random_links(spark):
    rng = random.Random(5)
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 150)]
    links += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    assert found(spark, links) == {g for g in expected(links) if len(g) > 1}


def test_empty_loops_and_nulls(spark):
    assert found(spark, []) == set()
    assert found(spark, [(1, 1), (2, None), (3, 4), (4, 3)]) == {frozenset({3, 4})}


def test_moves_are_put_together_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(module, "stored", lambda df, name, write=module.stored: written.append(name) or write(df, name))
    assert found(spark, [(k, k + 1) for k in range(60)]) == {frozenset(range(61))}
    assert written.count("moved") > 2 and written.count("home") == 1
