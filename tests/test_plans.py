"""Physical plans: no Python UDFs, no unpartitioned windows, pruned scans."""

from __future__ import annotations

import os
import re

import pytest

from loomkit.plans import elements


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    df = elements.label_title(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<page_id:bigint,position:int,kind:string>"]


def test_page_filter_reaches_the_scan(spark, data_root):
    df = elements.preview(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(dataset,testing\)", plan)
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job", [elements.label_title, elements.element_documents, elements.category_index],
    ids=lambda j: j.__name__,
)
def test_repeated_deliveries_are_removed_without_sorting(spark, data_root, job):
    assert "SortAggregate" not in plan_text(job(spark, os.path.join(data_root, "sf0.001")))
