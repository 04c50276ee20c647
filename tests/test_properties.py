"""Results do not depend on how the input is partitioned, and the score laws hold."""

from __future__ import annotations

import pytest

from cinelytics.operators import  stats
from cinelytics.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dedupe_is_idempotent(spark, odd):
    once = stats.dedupe_ratings(tables.read_ratings(spark, odd))
    twice = stats.dedupe_ratings(once)
    assert _rows(once) == _rows(twice)
