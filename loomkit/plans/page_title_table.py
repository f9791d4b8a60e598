"""One title for each page: its most title-like element and that element's text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import elements
from loomkit.plans.texts import lookup_texts
from loomkit.plans.titles import fit_title_naive_bayes, with_hashed_fields
from loomkit.session import new_run_dir
from loomkit.sources.element_files import read_element_texts
from loomkit.sources.sinks import write_table
from loomkit.sources.tables import read_table

SCORE_PLACES = 6


def score_title_candidates(training: DataFrame, candidates: DataFrame) -> DataFrame:
    """``candidates`` plus ``score``: the log of how much likelier than not each is a title,
    by naive Bayes on hashed fields, to six places.  0 where training lacks titles or
    lacks other elements, as there is nothing to tell them apart by."""
    if training.isEmpty():
        return candidates.withColumn("score", F.lit(0.0))
    model = fit_title_naive_bayes(with_hashed_fields(training))
    scored = model.log_odds(with_hashed_fields(candidates), "score").drop("features")
    return scored.withColumn("score", F.round("score", SCORE_PLACES))


def best_candidates(scored: DataFrame) -> DataFrame:
    """The highest-scoring candidate of each page; a tie goes to the lowest position.

    The best row is kept by an aggregate, which each task starts on its own rows, so a
    page with a large share of all candidates costs no more than others.
    """
    order = F.struct("score", (-F.col("position").cast("bigint")).alias("_before"))
    row = F.struct("position", "score", "label", "tag", "offset_x", "offset_y")
    return scored.groupBy("page_id").agg(F.max_by(row, order).alias("best")).select("page_id", "best.*")


def title_table(
    page_elements: DataFrame, pages: DataFrame, text_records: DataFrame
) -> DataFrame:
    """``page_id, url, position, score, label, title`` of every testing page.

    ``title`` is the text recorded for the page's title element; of several texts it is
    the smallest by code points.  Pages without candidates have NULLs.
    """
    scored = score_title_candidates(
        elements.elements_in(page_elements, pages, elements.TRAINING),
        elements.candidates_of(page_elements, pages),
    )
    best = best_candidates(scored)
    texts = lookup_texts(best, text_records).groupBy("page_id").agg(F.min("text").alias("title"))
    found = best.join(texts, "page_id", "left")
    return (
        pages.filter(F.col("dataset") == elements.TESTING)
        .select("page_id", "url")
        .join(found, "page_id", "left")
        .select("page_id", "url", "position", "score", "label", "title")
    )


def best_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title of every testing page, written as a table."""
    path = f"{new_run_dir(spark, 'page_titles')}/titles"
    write_table(
        title_table(
            read_table(spark, tables_dir, "page_elements"),
            read_table(spark, tables_dir, "crawled_pages"),
            read_element_texts(read_table(spark, tables_dir, "element_texts")),
        ),
        path,
    )
    return spark.read.parquet(path)
