"""The element set of a page crawl: distinct elements, their dataset and label.

An element is one ``(page_id, position)``; repeated deliveries are identical
copies and count once.  A page's ``dataset`` (``training`` or ``testing``)
comes from the crawled pages; elements of unknown pages have none.

Plan notes.  Copies are removed first with a hash aggregate on the columns a
job needs (partial aggregation on the map side, and balanced even when one page
holds a large share of all rows).  Keeping the first row of each key instead
would sort the whole table twice, as hash aggregates cannot hold strings.  The page lookup is an
equi-join on ``page_id`` that adaptive execution turns into a broadcast when
the measured page table is small, and otherwise a sort-merge join whose
skewed partitions (the hot page) it splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.functions.text import code_point_sum

TITLE_KIND = "title"
TRAINING = "training"
TESTING = "testing"
# Baseline heading rule: tags that name a page heading, and how far down the
# page (in pixels) a heading may start.
HEADING_TAGS = ("H1", "TITLE")
HEADING_MAX_OFFSET_Y = 320
FEATURE_FIELDS = [
    "tag", "tag_code", "x", "y", "offset_x", "offset_y", "width", "height", "text_length",
]
ELEMENT_COLUMNS = [
    "page_id", "position", *FEATURE_FIELDS, "kind", "captured_at",
]


def title_label(kind: Column) -> Column:
    """1.0 when ``kind`` is exactly ``title`` (case and spaces matter), else 0.0."""
    return F.when(kind == TITLE_KIND, 1.0).otherwise(0.0)


def distinct_elements(
    page_elements: DataFrame, columns: Sequence[str] = tuple(ELEMENT_COLUMNS)
) -> DataFrame:
    """One row per ``(page_id, position)``, with ``columns``."""
    return page_elements.select(*dict.fromkeys(["page_id", "position", *columns])).distinct()


def with_dataset(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each element's page ``dataset`` (NULL for unknown pages)."""
    return elements.join(pages.select("page_id", "dataset"), "page_id", "left")


def labelled_elements(
    page_elements: DataFrame, pages: DataFrame, columns: Sequence[str] = tuple(ELEMENT_COLUMNS)
) -> DataFrame:
    """Distinct elements with ``columns``, ``dataset`` and the title ``label``."""
    elements = with_dataset(distinct_elements(page_elements, [*columns, "kind"]), pages)
    return elements.withColumn("label", title_label(F.col("kind")))


def elements_in(
    page_elements: DataFrame, pages: DataFrame, dataset: str, row_filter: Column | None = None,
    columns: Sequence[str] = (*FEATURE_FIELDS, "kind"),
) -> DataFrame:
    """Distinct elements of the pages of one ``dataset``, with ``columns`` and ``dataset``;
    with ``kind`` comes the title ``label``.

    Repeated deliveries are identical copies, so ``row_filter`` runs on the
    raw rows and the shuffle that removes copies only carries rows that pass.
    The page restriction is a semi-join after de-duplication: joining first
    would partition rows by page alone, and the de-duplication would reuse
    that partitioning, leaving a hot page in one task.  After it, adaptive
    execution broadcasts a small page set or splits a skewed page.
    """
    rows = page_elements if row_filter is None else page_elements.filter(row_filter)
    chosen = of_dataset(distinct_elements(rows, columns), pages, dataset)
    chosen = chosen.withColumn("dataset", F.lit(dataset))
    return chosen.withColumn("label", title_label(F.col("kind"))) if "kind" in columns else chosen


def of_dataset(rows: DataFrame, pages: DataFrame, dataset: str) -> DataFrame:
    """The rows whose page belongs to ``dataset``, repeated deliveries included."""
    keys = pages.filter(F.col("dataset") == dataset).select("page_id")
    return rows.join(keys, "page_id", "left_semi")


def candidates_of(page_elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Title candidates: distinct testing elements with a position and text."""
    return elements_in(page_elements, pages, TESTING, is_candidate())


def is_positioned(offset_x: Column, offset_y: Column) -> Column:
    """False only when both offsets are at or below zero."""
    return (offset_x > 0) | (offset_y > 0)


def has_text(text_length: Column) -> Column:
    """Text length above zero; NULL fails."""
    return F.coalesce(text_length > 0, F.lit(False))


def is_candidate() -> Column:
    """A title candidate has a position on the page and carries text."""
    return F.coalesce(
        is_positioned(F.col("offset_x"), F.col("offset_y")), F.lit(False)
    ) & has_text(F.col("text_length"))


def in_dataset(elements: DataFrame, dataset: str) -> DataFrame:
    return elements.filter(F.col("dataset") == dataset)


def title_candidates(elements: DataFrame) -> DataFrame:
    """Testing elements that pass the position and text filters."""
    return elements.filter((F.col("dataset") == TESTING) & is_candidate())


def heading_rule(tag: Column, offset_y: Column) -> Column:
    """Baseline title score: 1.0 for a heading tag near the top of the page."""
    return F.when(
        tag.isin(*HEADING_TAGS) & (offset_y < HEADING_MAX_OFFSET_Y), 1.0
    ).otherwise(0.0)


def with_heading_rule(elements: DataFrame) -> DataFrame:
    return elements.withColumn("prediction", heading_rule(F.col("tag"), F.col("offset_y")))


def tag_code_mismatches(elements: DataFrame) -> DataFrame:
    """Elements whose tag code is not the sum of their tag's code points."""
    return (
        elements.select(
            "page_id", "position", "tag", "tag_code",
            code_point_sum(F.col("tag")).alias("expected_code"),
        )
        .filter(~F.col("tag_code").eqNullSafe(F.col("expected_code")))
    )
