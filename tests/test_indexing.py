"""Dense positions are exact under any partitioning and range count."""

from __future__ import annotations

import numpy as np
import pytest

from cinelytics.operators.indexing import dense_index


@pytest.mark.parametrize("ranges", [1, 3, 7, 64])
@pytest.mark.parametrize("partitions", [1, 5])
def test_dense_index_is_ascending_and_gapless(spark, ranges, partitions):
    rng = np.random.default_rng(ranges * 10 + partitions)
    ids = rng.choice(np.arange(1, 10**6) * 4_294_967_311, size=500, replace=False)
    values = [int(x) for x in ids] + [int(ids[0])] * 30 + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "id bigint").repartition(partitions)
    got = dense_index(df, "id", "idx", ranges=ranges).toPandas().sort_values("id")
    expected = np.sort(np.unique(ids))
    assert list(got.id) == list(expected)
    assert list(got.idx) == list(range(len(expected)))


def test_dense_index_of_empty_input(spark):
    df = spark.createDataFrame([], "id bigint")
    assert dense_index(df, "id", "idx").count() == 0
