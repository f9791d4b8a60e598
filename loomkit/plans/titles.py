"""Title-element classifiers: learn which element of a page is its title.

Three model families share the element set (distinct elements, dataset from
the page, label 1.0 for kind exactly ``title``):

* ``find_titles``: text model over short element documents (tag code and
  offsets), scored on title candidates, then the predicted titles' texts;
* ``classify_titles_by_tree``: decision tree with categorical geometry;
* naive Bayes over hashed element fields (count vectors from ``HashingTF``).

Workflows take DataFrames and an output folder and return their results;
the ``(spark, tables_dir)`` jobs at the bottom read the input tables and
write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.hashing import hashed_vector
from loomkit.models.naive_bayes import VectorNaiveBayes, fit_vector_naive_bayes
from loomkit.models.text import fit_text_model, score_text
from loomkit.models.trees import (
    TreeSpec,
    fit_tree_pipeline,
    leaf_rules,
    node_table,
    save_model,
    score_tree,
    stored_vocabularies,
)
from loomkit.operators import categories, elements, features, metrics
from loomkit.operators.elements import FEATURE_FIELDS, TESTING, TRAINING
from loomkit.operators.sequence import number_within_groups
from loomkit.plans.texts import lookup_texts
from loomkit.session import new_run_dir, run_concurrently
from loomkit.sources import element_files
from loomkit.sources.element_files import ELEMENT_COLUMNS, parse_element_lines
from loomkit.sources.sinks import read_accepted, write_split, write_table
from loomkit.sources.tables import read_lines, read_table
from loomkit.sources.element_files import read_element_texts as parse_texts

CANDIDATE_COLUMNS = [
    "page_id", "position", "candidate_id", "tag", "offset_x", "offset_y", "prediction", "probability",
]


#: What a title candidate's document and the training documents are made from.
DOCUMENT_FIELDS = ("tag_code", "offset_x", "offset_y")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elements.labelled_elements(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
        FEATURE_FIELDS,
    )


def _with_document(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "document",
        features.element_document(F.col("tag_code"), F.col("offset_x"), F.col("offset_y")),
    )


# ---------------------------------------------------------------- text model


def fit_title_text_model(training: DataFrame) -> PipelineModel:
    """Text model fitted on the documents of training elements (rows of
    other datasets are ignored)."""
    docs = _with_document(elements.in_dataset(training, TRAINING)).select("document", "label")
    return fit_text_model(docs, "document")


def score_candidates(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Title candidates with ``prediction`` and title ``probability``."""
    cands = _with_document(elements.title_candidates(labelled)).select(
        "page_id", "position", "tag", "offset_x", "offset_y", "document"
    )
    return score_text(model, cands).drop("document", "probabilities")


def write_scored_candidates(page_elements: DataFrame, pages: DataFrame, path: str) -> DataFrame:
    """Learn titles from the training pages, score every testing candidate and
    number the candidates of each page; written to ``path`` and read back."""
    model = fit_title_text_model(
        elements.elements_in(page_elements, pages, TRAINING, columns=(*DOCUMENT_FIELDS, "kind"))
    )
    scored = number_within_groups(
        score_candidates(model, elements.candidates_of(page_elements, pages)),
        "page_id", "position", "candidate_id",
    )
    write_table(scored.select(*CANDIDATE_COLUMNS), path)
    return page_elements.sparkSession.read.parquet(path)


@dataclass
class TitleSearch:
    candidates: DataFrame
    summary: DataFrame
    titles: DataFrame
    output_dir: str


def find_titles(
    page_elements: DataFrame, pages: DataFrame, text_records: DataFrame, output_dir: str
) -> TitleSearch:
    """Learn titles from training pages and look up the predicted titles' texts.

    Writes ``candidates`` (every scored candidate with its per-page
    candidate id, prediction and probability), ``summary`` (positive,
    non-positive and total counts) and ``titles`` under ``output_dir``.
    """
    spark = page_elements.sparkSession
    candidates = write_scored_candidates(page_elements, pages, f"{output_dir}/candidates")
    predicted = candidates.filter(F.col("prediction") > 0).select(
        "page_id", "position", "tag", "offset_x", "offset_y", "probability"
    )
    titles = lookup_texts(predicted, text_records, title_col="title")
    run_concurrently(
        lambda: write_table(metrics.prediction_summary(candidates), f"{output_dir}/summary"),
        lambda: write_table(titles, f"{output_dir}/titles"),
    )
    return TitleSearch(
        candidates=candidates,
        summary=spark.read.parquet(f"{output_dir}/summary"),
        titles=spark.read.parquet(f"{output_dir}/titles"),
        output_dir=output_dir,
    )


def titles_by_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of the testing candidates the text model predicts as titles."""
    search = find_titles(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
        parse_texts(read_table(spark, tables_dir, "element_texts")),
        new_run_dir(spark, "titles_by_logistic"),
    )
    return search.titles.select("page_id", "position", "tag", "title", "probability")


def scored_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every testing candidate with its per-page candidate id, the text
    model's prediction and its title probability (the flagship's full
    scoring table, before the text lookup)."""
    return write_scored_candidates(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
        new_run_dir(spark, "scored_candidates"),
    ).select(*CANDIDATE_COLUMNS)


def text_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted title probability of each distinct training document."""
    training = elements.elements_in(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
        TRAINING,
        columns=(*DOCUMENT_FIELDS, "kind"),
    )
    model = fit_title_text_model(training)
    docs = (
        _with_document(training)
        .groupBy("document")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label") == 1.0).alias("titles"),
        )
    )
    return score_text(model, docs).select("document", "rows", "titles", "probability")


# ---------------------------------------------------------------- decision tree

TITLE_TREE = TreeSpec(
    categorical=categories.CATEGORY_COLUMNS,
    numeric=["offset_x", "offset_y", "width", "height", "text_length"],
    max_depth=5,
    min_bins=1000,
)


@dataclass
class TreeRun:
    model: PipelineModel
    model_path: str
    predictions: DataFrame
    evaluation: DataFrame
    nodes: DataFrame
    correct: DataFrame
    reload_check: DataFrame


def fit_title_tree(training: DataFrame, spec: TreeSpec = TITLE_TREE) -> PipelineModel:
    """Fit the title tree: vocabularies from all training elements, the tree
    on those without a NULL feature."""
    training = elements.in_dataset(training, TRAINING).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        encoder = categories.fit_encoder(training, list(spec.categorical))
        return fit_tree_pipeline(training.dropna(subset=FEATURE_FIELDS), encoder, spec)
    finally:
        training.unpersist()


def _tree_sets(page_elements: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training elements, and testing elements the tree can score (no NULL feature)."""
    training = elements.elements_in(page_elements, pages, TRAINING)
    testing = elements.elements_in(page_elements, pages, TESTING).dropna(subset=FEATURE_FIELDS)
    return training, testing


def classify_titles_by_tree(
    page_elements: DataFrame, pages: DataFrame, output_dir: str, spec: TreeSpec = TITLE_TREE
) -> TreeRun:
    """Train, score testing elements, report metrics, nodes and correct rows,
    save the model with its vocabularies once, reload it and score again."""
    spark = page_elements.sparkSession
    training, testing = _tree_sets(page_elements, pages)
    model = fit_title_tree(training, spec)
    model_path = f"{output_dir}/model"
    testing = testing.select("page_id", "position", "label", *FEATURE_FIELDS)
    scored = score_tree(model, testing, spec.categorical)
    run_concurrently(
        lambda: save_model(model, model_path),
        lambda: write_table(scored, f"{output_dir}/scored"),
    )
    scored = spark.read.parquet(f"{output_dir}/scored")
    _, _, _, reloaded = run_concurrently(
        lambda: write_table(metrics.evaluation(scored), f"{output_dir}/evaluation"),
        lambda: write_table(node_table(spark, model, model_path), f"{output_dir}/nodes"),
        lambda: write_table(
            scored.filter(F.col("label") == F.col("prediction")), f"{output_dir}/correct"
        ),
        lambda: PipelineModel.load(model_path),
    )
    both = score_tree(
        reloaded, scored.select("page_id", "position", *FEATURE_FIELDS, F.col("prediction").alias("_first")),
        spec.categorical,
    )
    write_table(
        both.agg(F.count("*").alias("rows"), F.count_if(~F.col("prediction").eqNullSafe(F.col("_first"))).alias("differences")),
        f"{output_dir}/reload_check",
    )
    return TreeRun(
        model=model,
        model_path=model_path,
        predictions=scored.select("page_id", "position", "label", "prediction"),
        evaluation=spark.read.parquet(f"{output_dir}/evaluation"),
        nodes=spark.read.parquet(f"{output_dir}/nodes"),
        correct=spark.read.parquet(f"{output_dir}/correct"),
        reload_check=spark.read.parquet(f"{output_dir}/reload_check"),
    )


def titles_by_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title tree predictions for testing elements; metrics, nodes, correct rows and the
    stored model are written alongside."""
    run = classify_titles_by_tree(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
        new_run_dir(spark, "titles_by_tree"),
    )
    return run.predictions


def describe_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted title tree, one row per node."""
    training, _ = _tree_sets(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
    )
    model = fit_title_tree(training)
    return node_table(spark, model, scratch_dir=new_run_dir(spark, "title_tree"))


def tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted title tree as rules: one row per leaf with the conditions on its path,
    such as ``tag IN ('H1', 'TITLE')``, and its prediction.  A rule is a SQL condition on
    element columns."""
    training, _ = _tree_sets(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
    )
    model = fit_title_tree(training)
    nodes = node_table(spark, model, scratch_dir=new_run_dir(spark, "tree_rules"))
    return leaf_rules(nodes, TITLE_TREE, stored_vocabularies(model, TITLE_TREE.categorical))


def round_trip_title_tree(
    page_elements: DataFrame, pages: DataFrame, model_path: str, spec: TreeSpec = TITLE_TREE,
    overwrite: bool = False,
) -> DataFrame:
    """Fit, save once to ``model_path`` (an existing path is an error unless
    ``overwrite``), reload, and score testing elements with both models."""
    training, testing = _tree_sets(page_elements, pages)
    model = fit_title_tree(training, spec)
    save_model(model, model_path, overwrite=overwrite)
    reloaded = PipelineModel.load(model_path)
    testing = testing.select("page_id", "position", *FEATURE_FIELDS)
    first = score_tree(model, testing, spec.categorical).withColumnRenamed(
        "prediction", "_first"
    )
    both = score_tree(reloaded, first, spec.categorical)
    return both.select(
        "page_id",
        "position",
        F.col("_first").alias("prediction"),
        F.col("prediction").alias("reloaded_prediction"),
    )


def title_model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the fitted title tree and of its saved-and-reloaded copy for every
    testing element."""
    return round_trip_title_tree(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
        f"{new_run_dir(spark, 'title_model')}/model",
    )


# ---------------------------------------------------------------- naive Bayes


def _hashed_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and testing elements with their hashed field-count vectors."""
    labelled = _labelled(spark, tables_dir).filter(F.col("dataset").isin(TRAINING, TESTING))
    return with_hashed_fields(labelled).select("page_id", "position", "dataset", "label", "features")


def with_hashed_fields(rows: DataFrame) -> DataFrame:
    """``rows`` plus ``features``: the nine element fields counted into hash buckets."""
    terms = features.field_terms(FEATURE_FIELDS)
    return hashed_vector(rows, terms, features.FIELD_BUCKETS, "features")


def fit_title_naive_bayes(hashed: DataFrame) -> VectorNaiveBayes:
    """Naive Bayes (smoothing 1) fitted on the training rows of hashed elements."""
    return fit_vector_naive_bayes(
        elements.in_dataset(hashed, TRAINING), num_buckets=features.FIELD_BUCKETS
    )


def naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log priors and log likelihoods of naive Bayes fitted on the training elements'
    hashed fields."""
    model = fit_title_naive_bayes(_hashed_elements(spark, tables_dir))
    return model.parameters(spark)


def _naive_bayes_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    hashed = _hashed_elements(spark, tables_dir)
    model = fit_title_naive_bayes(hashed)
    testing = elements.in_dataset(hashed, TESTING)
    return model.predict(testing).select("page_id", "position", "label", "prediction")


def titles_by_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes predictions for testing elements; accuracy (percent) and
    mean squared error are written next to them."""
    out = new_run_dir(spark, "titles_by_naive_bayes")
    write_table(_naive_bayes_predictions(spark, tables_dir), f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    write_table(metrics.evaluation(predictions), f"{out}/evaluation")
    return predictions


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the naive Bayes title classifier on testing elements."""
    return metrics.confusion_counts(_naive_bayes_predictions(spark, tables_dir))


# ---------------------------------------------------------------- element files

SMALL_TREE = TreeSpec(
    categorical=["tag_code"],
    numeric=["x", "y", "offset_x", "offset_y", "width", "height", "text_length"],
    max_depth=4,
    min_bins=100,
)


def read_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed element rows of the valid lines of element files."""
    return element_files.read_elements(read_lines(spark, tables_dir, "element_lines"))


def load_element_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed element rows and quarantined lines, written in one pass."""
    parsed = parse_element_lines(read_lines(spark, tables_dir, "element_lines"))
    path = f"{new_run_dir(spark, 'element_lines')}/elements"
    schema = write_split(parsed, path, ELEMENT_COLUMNS, ["file_name", "line_no", "line"])
    return read_accepted(spark, path, ELEMENT_COLUMNS, schema)


def classify_element_lines(lines: DataFrame, output_dir: str, spec: TreeSpec = SMALL_TREE):
    """Small tree over element files: fit on ``layout/training``, score
    ``layout/testing``; writes accuracy, nodes and correct pairs."""
    spark = lines.sparkSession
    rows = element_files.read_elements(lines).withColumn(
        "label", elements.title_label(F.col("kind"))
    )
    training = rows.filter(F.col("dataset") == TRAINING).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        encoder = categories.fit_encoder(training, list(spec.categorical))
        model = fit_tree_pipeline(training, encoder, spec)
    finally:
        training.unpersist()
    testing = rows.filter(F.col("dataset") == TESTING)
    scored = score_tree(model, testing, spec.categorical).select(
        "file_name", "line_no", "label", "prediction"
    )
    write_table(scored, f"{output_dir}/scored")
    scored = spark.read.parquet(f"{output_dir}/scored")
    run_concurrently(
        lambda: write_table(metrics.accuracy(scored), f"{output_dir}/accuracy"),
        lambda: write_table(node_table(spark, model, scratch_dir=output_dir), f"{output_dir}/nodes"),
        lambda: write_table(
            scored.filter(F.col("label") == F.col("prediction")), f"{output_dir}/correct"
        ),
    )
    return scored


def titles_by_small_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small tree over raw element files: predictions for testing lines, with accuracy,
    nodes and correct pairs written."""
    return classify_element_lines(
        read_lines(spark, tables_dir, "element_lines"), new_run_dir(spark, "small_tree")
    )


# ---------------------------------------------------------------- comparison


def title_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, percentage and mean squared error of the title classifiers
    on the same testing elements, one row per model: the decision tree, naive
    Bayes and the baseline heading rule (elements with a NULL feature, which
    the tree cannot score, are left out for all three)."""
    training, testing = _tree_sets(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
    )
    tree = fit_title_tree(training)
    bayes = fit_title_naive_bayes(with_hashed_fields(training))
    scored = score_tree(tree, testing.select("label", *FEATURE_FIELDS), TITLE_TREE.categorical)
    scored = scored.select("label", *FEATURE_FIELDS, F.col("prediction").alias("decision_tree"))
    scored = bayes.predict(with_hashed_fields(scored)).withColumnRenamed("prediction", "naive_bayes")
    scored = elements.with_heading_rule(scored).withColumnRenamed("prediction", "heading_rule")
    models = ["decision_tree", "naive_bayes", "heading_rule"]
    each = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("prediction")) for m in models])
    scored = scored.select("label", F.explode(each).alias("m")).select("label", "m.*")
    diff = F.col("label") - F.col("prediction")
    agg = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        F.avg(diff * diff).alias("mse"),
    )
    share = F.col("correct") / F.col("rows")
    return agg.select(
        "model", "rows", "correct", F.round(share, 4).alias("accuracy"),
        (share * 100).alias("accuracy_pct"), "mse",
    )
