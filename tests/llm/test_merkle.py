from hashlib import sha256

import pytest

from cinelytics.llm import merkle as m

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copy string, key int, tree string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1]))


def tree(nodes):
    """All levels of the tree over ``nodes``."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][k:k + m.FAN]) for k in range(0, len(levels[-1]), m.FAN)])
    return levels


def proof(levels, at):
    for level in levels[:-1]:
        first = at - at % m.FAN
        yield level[first:at], level[at + 1:first + m.FAN]
        at //= m.FAN


def brute_force(rows):
    """What :func:`m.audit` returns, from trees built in one piece."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf(r) for r in groups[g]]) for g in order]
    top = tree([t[-1][0] for t in trees])
    out = []
    for g, (lang, levels) in enumerate(zip(order, trees)):
        for k, row in enumerate(groups[lang]):
            steps = [*proof(levels, k), *proof(top, g)]
            node = leaf([row[0], row[5], *row[2:]])
            for before, after in steps:
                node = digest([*before, node, *after])
            out.append((row[0], leaf(row), levels[-1][0], top[-1][0],
                        digest(x for before, after in steps for x in before + after), node, node == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("nodes", [1, 2, 8, 9, 64, 65, 600])
def test_log_places_and_proofs(nodes):
    leaves = [digest(str(n)) for n in range(nodes)]
    levels = tree(leaves)
    log = m.write_log(leaves, len(levels) - 1)
    assert m.levels_above(nodes) == len(levels) - 1 and len(log) == 64 * sum(map(len, levels))
    for level, row in enumerate(levels):
        for k, node in enumerate(row):
            at = 64 * m.log_place(level, k, nodes)
            assert log[at:at + 64] == node
    assert all(m.fold(leaves[k], m.siblings(log, k, nodes, len(levels) - 1)) == levels[-1][0] for k in range(nodes))


def test_audit_matches_plain_trees(spark):
    """Several tiers of builders, an uneven group, a group of one row, null and empty groups, repeated rows."""
    rows = [(k * 7 % 9001, f"Text {k}é", "en", "s", k, f"Text {k}é" if k % 3 else f"text {k}é", 1, "x") for k in range(9000)]
    rows += [(k, None if k % 2 else "", ["", None, "de", "日本"][k % 4], None, None, "" if k % 5 == 0 else None, 1, "y")
             for k in range(40)]
    rows += [(1, "alone", "zz", "a", 5, "alone", 1, None), (None, "A", "de", "b", 1, "A", 0, ""), rows[3], rows[3]]
    got = m.audit(spark.createDataFrame(rows, COLUMNS).repartition(5), "copy").collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_one_row_and_no_rows(spark):
    row = (1, "a", None, None, None, "a", 1, "x")
    assert [tuple(r) for r in m.audit(spark.createDataFrame([row], COLUMNS)).collect()] == brute_force([row])
    assert m.audit(spark.createDataFrame([], COLUMNS)).count() == 0
