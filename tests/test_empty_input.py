"""Jobs on empty input tables: empty results, zero counts and NULL ratios."""

from __future__ import annotations

import pytest

from loomkit.plans import elements, points
from loomkit.sources.tables import SCHEMAS
from tests.tables import write_tables


@pytest.fixture(scope="module")
def empty_tables(spark):
    from loomkit.session import new_run_dir

    return write_tables(spark, new_run_dir(spark, "empty"), {name: [] for name in SCHEMAS})


def test_metrics_on_no_rows(spark, empty_tables):
    acc = elements.accuracy(spark, empty_tables).first()
    assert (acc["rows"], acc["correct"], acc["accuracy"], acc["accuracy_pct"]) == (0, 0, None, None)
    assert elements.mean_squared_error(spark, empty_tables).first()["mse"] is None
    summary = elements.prediction_summary(spark, empty_tables).first()
    assert (summary["positives"], summary["non_positives"], summary["total"]) == (0, 0, 0)
    err = points.training_error(spark, empty_tables).first()
    assert (err["rows"], err["errors"], err["training_error"]) == (0, 0, None)
    cost = points.cluster_cost(spark, empty_tables).first()
    assert (cost["points"], cost["sum_distance"], cost["sum_squared_distance"]) == (0, None, None)


def test_training_error_of_no_rows_is_null(spark, empty_tables):
    for job in (points.logistic_training_error, points.svm_training_error):
        assert tuple(job(spark, empty_tables).first()) == (0, 0, None)
