"""Session helpers: shared folders, fit-input sizing and concurrent actions."""

from __future__ import annotations

import pytest

from loomkit.operators.partitioning import persisted_for_fit
from loomkit.session import new_run_dir, run_concurrently, shared_dir


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_fit_input_is_coalesced_to_its_size_and_released(spark):
    df = spark.range(1000).repartition(8)
    with persisted_for_fit(df, rows_per_partition=300) as sized:
        assert sized.rdd.getNumPartitions() == 4
        assert sized.count() == 1000
    assert not df.is_cached


def test_concurrent_actions_keep_order_and_raise_errors(spark):
    got = run_concurrently(lambda: spark.range(3).count(), lambda: spark.range(5).count())
    assert got == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1, lambda: 1 / 0)
