"""Jobs over the page-element crawl: element set, labels, features, profiles.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame; jobs that store tables write under the session's shared
checkpoint folder.  Elements are distinct ``(page_id, position)`` pairs
(repeats are identical), ``dataset`` comes from the page, and the title label
is 1.0 only for ``kind`` exactly ``title``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import categories, elements, features, metrics
from loomkit.operators.elements import FEATURE_FIELDS, TESTING, TRAINING
from loomkit.operators.sequence import number_within_groups
from loomkit.session import new_run_dir, shared_dir
from loomkit.sources.sinks import write_table
from loomkit.sources.tables import read_table


def element_set(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = tuple(elements.ELEMENT_COLUMNS)
) -> DataFrame:
    """Distinct elements with ``columns``, ``dataset`` and ``label``."""
    return elements.labelled_elements(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
        columns,
    )


def _distinct(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return elements.distinct_elements(read_table(spark, tables_dir, "page_elements"), columns)


def _in(
    spark: SparkSession, tables_dir: str, dataset: str, row_filter=None,
    columns: Sequence[str] = (*FEATURE_FIELDS, "kind"),
) -> DataFrame:
    return elements.elements_in(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
        dataset,
        row_filter,
        columns,
    )


def _training_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries do not change a set of values, so they stay in."""
    rows = elements.of_dataset(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
        TRAINING,
    )
    return categories.vocabulary(rows).select("column_name", "value", "category_index")


def _vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training vocabulary, stored once and read back for the lookups."""
    path = new_run_dir(spark, "vocabulary")
    write_table(_training_vocabulary(spark, tables_dir), path)
    return spark.read.schema("column_name string, value string, category_index int").parquet(path)


# ---------------------------------------------------------------- filters, labels


def label_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct element with its kind and title label (1.0 only for kind exactly 'title')."""
    return _distinct(spark, tables_dir, "kind").select(
        "page_id", "position", "kind", elements.title_label(F.col("kind")).alias("label")
    )


def positioned_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct elements with a position on the page: either offset above zero."""
    d = _distinct(spark, tables_dir, "offset_x", "offset_y")
    return d.filter(elements.is_positioned(F.col("offset_x"), F.col("offset_y"))).select(
        "page_id", "position", "offset_x", "offset_y"
    )


def elements_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct elements that carry text (text length above zero; NULL fails)."""
    d = _distinct(spark, tables_dir, "text_length")
    return d.filter(elements.has_text(F.col("text_length"))).select(
        "page_id", "position", "text_length"
    )


def tag_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct elements whose tag code differs from the sum of their tag's code points."""
    return elements.tag_code_mismatches(_distinct(spark, tables_dir, "tag", "tag_code"))


def duplicate_element_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements delivered more than once, with the number of copies."""
    pe = read_table(spark, tables_dir, "page_elements")
    return (
        pe.groupBy("page_id", "position")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def load_page_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean element table, written partitioned by dataset and read back.

    The number of repeated deliveries removed is written next to it
    (``repeats_removed``), computed from the written table's size.
    """
    labelled = element_set(spark, tables_dir)
    out_dir = new_run_dir(spark, "page_elements")
    columns = [*elements.ELEMENT_COLUMNS, "dataset", "label"]
    clean = labelled.select(*columns)
    write_table(clean, f"{out_dir}/elements", partition_by=["dataset"])
    table = spark.read.schema(clean.schema).parquet(f"{out_dir}/elements").select(*columns)
    raw_rows = read_table(spark, tables_dir, "page_elements").count()
    kept = table.count()
    spark.createDataFrame(
        [(raw_rows, kept, raw_rows - kept)], "rows bigint, elements bigint, repeats_removed bigint"
    ).write.parquet(f"{out_dir}/report")
    return table


# ---------------------------------------------------------------- categories


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary of tag, tag code, x and y over training elements, with each value's index."""
    return _training_vocabulary(spark, tables_dir)


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category indexes of every testing element by the training vocabulary (unseen or
    NULL: the vocabulary size)."""
    vocab = _vocabulary(spark, tables_dir)
    testing = _in(spark, tables_dir, TESTING, columns=categories.CATEGORY_COLUMNS)
    indexed = categories.index_by_vocabulary(testing, vocab, categories.CATEGORY_COLUMNS)
    return indexed.select(
        "page_id", "position", *[c + "_index" for c in categories.CATEGORY_COLUMNS]
    )


def unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per categorical column: vocabulary size, testing elements with an unseen (or NULL)
    value, testing elements."""
    vocab = _vocabulary(spark, tables_dir)
    sizes = dict.fromkeys(categories.CATEGORY_COLUMNS, 0) | categories.vocabulary_table_sizes(vocab)
    testing = _in(spark, tables_dir, TESTING, columns=categories.CATEGORY_COLUMNS)
    indexed = categories.index_by_vocabulary(testing, vocab, categories.CATEGORY_COLUMNS)
    counts = indexed.agg(
        F.count(F.lit(1)).alias("testing_rows"),
        *[
            F.count_if(F.col(c + "_index") == float(sizes[c])).alias(c)
            for c in categories.CATEGORY_COLUMNS
        ],
    )
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(sizes[c]).cast("bigint").alias("vocabulary_size"),
                F.col(c).alias("unseen_rows"),
            )
            for c in categories.CATEGORY_COLUMNS
        ]
    )
    return counts.select(F.explode(per_column).alias("c"), "testing_rows").select(
        "c.column_name", "c.vocabulary_size", "c.unseen_rows", "testing_rows"
    )


def dense_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled nine-value arrays (four category indexes, five geometry numbers) of
    NULL-free training and testing elements."""
    labelled = element_set(spark, tables_dir, FEATURE_FIELDS)
    vocab = _vocabulary(spark, tables_dir)
    usable = labelled.filter(F.col("dataset").isin(TRAINING, TESTING)).dropna(
        subset=FEATURE_FIELDS[1:]
    )
    indexed = categories.index_by_vocabulary(usable, vocab, categories.CATEGORY_COLUMNS)
    vector = features.dense_vector(
        [c + "_index" for c in categories.CATEGORY_COLUMNS] + FEATURE_FIELDS[4:]
    )
    return indexed.select("page_id", "position", "dataset", "label", vector.alias("features"))


def hashed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled hashed counts (100 buckets) of the nine raw fields of every training and
    testing element."""
    labelled = element_set(spark, tables_dir, FEATURE_FIELDS)
    usable = labelled.filter(F.col("dataset").isin(TRAINING, TESTING))
    hashed = features.hashed_fields(usable, FEATURE_FIELDS)
    return hashed.select("page_id", "position", "label", "buckets", "counts")


def element_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and testing elements as short documents of tag code and offsets, with the
    title label."""
    labelled = element_set(spark, tables_dir, ["tag", "tag_code", "offset_x", "offset_y"])
    usable = labelled.filter(F.col("dataset").isin(TRAINING, TESTING))
    return usable.select(
        "page_id",
        "position",
        "dataset",
        "tag",
        features.element_document(F.col("tag_code"), F.col("offset_x"), F.col("offset_y")).alias(
            "document"
        ),
        "label",
    )


# ---------------------------------------------------------------- rule-scored testing rows


RULE_FIELDS = ("tag", "offset_y")


def _testing_with_rule(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = (*RULE_FIELDS, "kind")
) -> DataFrame:
    return elements.with_heading_rule(_in(spark, tables_dir, TESTING, columns=columns))


def _candidates(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return _in(spark, tables_dir, TESTING, elements.is_candidate(), columns)


def _candidates_with_rule(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return elements.with_heading_rule(_candidates(spark, tables_dir, *RULE_FIELDS, *columns))


def predicted_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title candidates the heading rule scores positive, as fed to the text lookup."""
    scored = _candidates_with_rule(spark, tables_dir, "offset_x")
    return scored.filter(F.col("prediction") > 0).select(
        "page_id", "position", "tag", "offset_x", "offset_y"
    )


def label_prediction_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and heading-rule prediction of every testing element."""
    return _testing_with_rule(spark, tables_dir).select(
        "page_id", "position", "label", "prediction"
    )


def correct_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Testing elements whose heading-rule prediction equals their label."""
    pairs = label_prediction_pairs(spark, tables_dir)
    return pairs.filter(F.col("label") == F.col("prediction"))


def feature_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and named feature values of every testing element the heading rule gets right."""
    scored = _testing_with_rule(spark, tables_dir, (*FEATURE_FIELDS, "kind"))
    return scored.filter(F.col("label") == F.col("prediction")).select(
        "page_id", "position", "label", *FEATURE_FIELDS
    )


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates scored positive, non-positive and in total by the heading rule."""
    return metrics.prediction_summary(_candidates_with_rule(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the heading rule on testing elements: rounded fraction and unrounded
    percentage."""
    return metrics.accuracy(_testing_with_rule(spark, tables_dir))


def mean_squared_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared difference between label and heading-rule prediction on testing elements."""
    return metrics.mean_squared_error(_testing_with_rule(spark, tables_dir))


# ---------------------------------------------------------------- candidates


def candidate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless zero-based candidate ids within each page, in position order."""
    cands = _candidates(spark, tables_dir).select("page_id", "position")
    return number_within_groups(cands, "page_id", "position", "candidate_id")


def preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The first title candidates in page and position order, for a quick look."""
    cands = _candidates(spark, tables_dir, "tag", "offset_x", "offset_y")
    return (
        cands.select("page_id", "position", "tag", "offset_x", "offset_y")
        .orderBy("page_id", "position")
        .limit(rows)
    )


def write_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates with their ids, written as Parquet and read back."""
    cands = _candidates(spark, tables_dir, "tag", "text_length").drop("dataset")
    numbered = number_within_groups(cands, "page_id", "position", "candidate_id")
    columns = ["page_id", "position", "candidate_id", "tag", "text_length"]
    path = f"{new_run_dir(spark, 'candidates')}/candidates"
    write_table(numbered.select(*columns), path)
    return spark.read.parquet(path).select(*columns)


def candidates_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per testing page (with or without elements): host, elements and title candidates."""
    pages = read_table(spark, tables_dir, "crawled_pages").filter(F.col("dataset") == TESTING)
    d = _distinct(spark, tables_dir, "offset_x", "offset_y", "text_length")
    per_page = d.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_if(elements.is_candidate()).alias("candidates"),
    )
    return pages.select("page_id", "host").join(per_page, "page_id", "left").select(
        "page_id",
        "host",
        F.coalesce("elements", F.lit(0)).alias("elements"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )


# ---------------------------------------------------------------- profiles


def dataset_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset (NULL for unknown pages): raw rows and distinct elements."""
    pe = read_table(spark, tables_dir, "page_elements")
    pages = read_table(spark, tables_dir, "crawled_pages")
    per_element = pe.groupBy("page_id", "position").agg(F.count(F.lit(1)).alias("copies"))
    joined = elements.with_dataset(per_element, pages)
    return joined.groupBy("dataset").agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("elements")
    )


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: elements, titles, title share, pages, pages without a title and with
    several."""
    pages = read_table(spark, tables_dir, "crawled_pages").filter(
        F.col("dataset").isin(TRAINING, TESTING)
    )
    d = _distinct(spark, tables_dir, "kind")
    per_page = d.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("elements"),
        F.sum(elements.title_label(F.col("kind"))).alias("titles"),
    )
    joined = pages.select("page_id", "dataset").join(per_page, "page_id", "left").select(
        "dataset",
        F.coalesce("elements", F.lit(0)).alias("elements"),
        F.coalesce("titles", F.lit(0.0)).alias("titles"),
    )
    out = joined.groupBy("dataset").agg(
        F.sum("elements").cast("bigint").alias("elements"),
        F.sum("titles").cast("bigint").alias("titles"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("titles") == 0).alias("pages_without_title"),
        F.count_if(F.col("titles") > 1).alias("pages_with_several_titles"),
    )
    return out.select(
        "dataset",
        "elements",
        "titles",
        F.try_divide(F.col("titles").cast("double"), F.col("elements").cast("double")).alias(
            "title_share"
        ),
        "pages",
        "pages_without_title",
        "pages_with_several_titles",
    )


def host_title_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: pages, distinct elements of those pages and labelled titles."""
    pages = read_table(spark, tables_dir, "crawled_pages")
    d = _distinct(spark, tables_dir, "kind")
    per_page = d.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("elements"),
        F.sum(elements.title_label(F.col("kind"))).alias("titles"),
    )
    joined = pages.select("page_id", "host").join(per_page, "page_id", "left")
    return joined.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("elements"), F.lit(0)).cast("bigint").alias("elements"),
        F.coalesce(F.sum("titles"), F.lit(0.0)).cast("bigint").alias("titles"),
    )


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct non-NULL values of each element column (HyperLogLog++, 1%
    relative error)."""
    pe = read_table(spark, tables_dir, "page_elements")
    counts = pe.agg(*[F.approx_count_distinct(c, 0.01).alias(c) for c in FEATURE_FIELDS])
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("distinct_values"))
            for c in FEATURE_FIELDS
        ]
    )
    return counts.select(F.explode(per_column).alias("c")).select("c.*")


GEOMETRY_COLUMNS = ["offset_x", "offset_y", "width", "height", "text_length"]
QUANTILES = [0.25, 0.5, 0.75, 0.99]


def approx_geometry_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of element geometry over distinct elements."""
    d = _distinct(spark, tables_dir, *GEOMETRY_COLUMNS)
    qs = d.agg(
        *[F.percentile_approx(c, QUANTILES, 10000).alias(c) for c in GEOMETRY_COLUMNS]
    )
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("values"))
            for c in GEOMETRY_COLUMNS
        ]
    )
    exploded = qs.select(F.explode(per_column).alias("c")).select(
        "c.column_name",
        F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("c.values").alias("value")).alias("z"),
    )
    return exploded.select("column_name", F.explode("z").alias("e")).select(
        "column_name", F.col("e.q").alias("q"), F.col("e.value").cast("int").alias("value")
    )


def approx_top_hosts(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``share`` of all element rows of known pages.

    Rows are first counted per page (partial aggregation absorbs a hot page),
    then per host; the counts are exact, which meets any tolerance.
    """
    pe = read_table(spark, tables_dir, "page_elements")
    pages = read_table(spark, tables_dir, "crawled_pages")
    per_page = pe.groupBy("page_id").agg(F.count(F.lit(1)).alias("rows"))
    per_host = (
        per_page.join(pages.select("page_id", "host"), "page_id")
        .groupBy("host")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )
    shared_dir(spark)
    per_host = per_host.checkpoint()  # read twice: for the total and for the answer
    n = per_host.agg(F.sum("rows")).first()[0] or 0
    return per_host.filter(F.col("rows") >= F.lit(share * n)).select("host", "rows")
