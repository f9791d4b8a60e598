"""Decision-tree classifiers with categorical features, and their node tables.

A tree pipeline is: category encoder (training vocabularies, unseen values
to an extra index) -> vector assembler -> ``DecisionTreeClassifier`` with Gini
impurity.  The encoder marks each index column nominal with arity
vocabulary size + 1, so the tree splits those columns on category subsets.
The bin count is raised to the largest arity when that is higher, because a
tree cannot bin a category column with more values than bins.

Saving the fitted ``PipelineModel`` stores the vocabularies with the tree, so
a reloaded model indexes unseen values the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators.categories import INDEX_SUFFIX, vocabulary_sizes, with_text_columns
from loomkit.operators.partitioning import persisted_for_fit


def class_label(label: Column, classes: int = 2) -> Column:
    """``label`` as a double marked as a target with ``classes`` classes, numbered from 0."""
    attributes = {"ml_attr": {"type": "nominal", "num_vals": classes, "name": "label"}}
    return label.cast("double").alias("label", metadata=attributes)


@dataclass
class TreeSpec:
    categorical: Sequence[str]
    numeric: Sequence[str]
    max_depth: int
    min_bins: int
    seed: int = 7


def fit_tree_pipeline(
    training: DataFrame, encoder: PipelineModel | None, spec: TreeSpec, classes: int = 2
) -> PipelineModel:
    """Fit encoder -> assembler -> tree on ``training`` (needs ``label``, a class number).

    Without categorical columns the encoder is ``None`` and left out.  The
    training rows are persisted while the tree makes its passes (bin
    boundaries, then one aggregate per level).
    """
    sizes = vocabulary_sizes(encoder, spec.categorical) if encoder is not None else {}
    largest_arity = max((s + 1 for s in sizes.values()), default=0)
    assembler = VectorAssembler(
        inputCols=[c + INDEX_SUFFIX for c in spec.categorical] + list(spec.numeric),
        outputCol="features",
    )
    tree = DecisionTreeClassifier(
        labelCol="label",
        featuresCol="features",
        impurity="gini",
        maxDepth=spec.max_depth,
        maxBins=max(spec.min_bins, largest_arity),
        seed=spec.seed,
    )
    prepared = with_text_columns(
        training.withColumn("label", class_label(F.col("label"), classes)), spec.categorical
    )
    stages = ([encoder] if encoder is not None else []) + [assembler, tree]
    with persisted_for_fit(prepared) as rows:
        return Pipeline(stages=stages).fit(rows)


def fit_named_class_tree(
    training: DataFrame, encoder: PipelineModel | None, spec: TreeSpec, class_col: str,
    predicted_col: str,
) -> PipelineModel:
    """Fit a tree with one class for each value of the text column ``class_col``.

    The model predicts the value itself, in ``predicted_col``: the class vocabulary is a
    stage of the pipeline and is stored with it.  Like a category vocabulary it is
    collected to the driver.  Rows without a class are left out.
    """
    known = training.filter(F.col(class_col).isNotNull())
    names = sorted(r[0] for r in known.select(class_col).distinct().collect())
    if not names:
        raise ValueError(f"no training row has a {class_col}")
    numbers = StringIndexerModel.from_labels(names, inputCol=class_col, outputCol="label")
    # Spark needs two classes; a second one without rows is never predicted.
    numbered = numbers.transform(known.drop("label"))
    tree = fit_tree_pipeline(numbered, encoder, spec, classes=max(2, len(names)))
    to_name = IndexToString(inputCol="prediction", outputCol=predicted_col, labels=names)
    return PipelineModel(stages=[*tree.stages, to_name])


def score_tree(model: PipelineModel, rows: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """``rows`` plus ``prediction`` (0.0/1.0)."""
    out = model.transform(with_text_columns(rows, categorical))
    return out.drop(
        *[f"_{c}_text" for c in categorical],
        *[c + INDEX_SUFFIX for c in categorical],
        "features", "rawPrediction", "probability",
    )


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save ``model``; an existing ``path`` is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def tree_stage(model: PipelineModel) -> tuple[int, DecisionTreeClassificationModel]:
    """Position and model of the tree stage in a fitted pipeline."""
    for i, stage in enumerate(model.stages):
        if isinstance(stage, DecisionTreeClassificationModel):
            return i, stage
    raise ValueError("pipeline has no decision tree")


NODE_SCHEMA = (
    "node_id int, depth int, is_leaf boolean, feature int, threshold double, "
    "categories array<double>, prediction double, impurity double, gain double, "
    "left_child int, right_child int"
)


def node_table(
    spark: SparkSession, model: PipelineModel, saved_path: str | None = None,
    scratch_dir: str | None = None,
) -> DataFrame:
    """One row per tree node, read from the stored model's node data.

    ``saved_path`` is where the whole pipeline was saved; without one, the
    tree stage alone is saved under ``scratch_dir``.  A tree of depth d has at
    most 2^(d+1) - 1 nodes, so the node rows are bounded by the depth limit;
    depths are derived from the child links.
    """
    index, tree = tree_stage(model)
    if saved_path is not None:
        data_path = f"{saved_path}/stages/{index}_{tree.uid}/data"
    elif scratch_dir is not None:
        tree.write().save(f"{scratch_dir}/tree")
        data_path = f"{scratch_dir}/tree/data"
    else:
        raise ValueError("give saved_path or scratch_dir")
    data = spark.read.parquet(data_path)
    nodes = {r["id"]: r for r in data.collect()}
    depth = {0: 0}
    order = [0]
    for node_id in order:
        r = nodes[node_id]
        for child in (r["leftChild"], r["rightChild"]):
            if child is not None and child >= 0:
                depth[child] = depth[node_id] + 1
                order.append(child)
    rows = []
    for node_id in sorted(nodes):
        r = nodes[node_id]
        leaf = r["leftChild"] is None or r["leftChild"] < 0
        split = r["split"]
        numeric = not leaf and split["numCategories"] < 0
        rows.append(
            (
                node_id,
                depth.get(node_id),
                leaf,
                None if leaf else split["featureIndex"],
                float(split["leftCategoriesOrThreshold"][0]) if numeric else None,
                [float(v) for v in split["leftCategoriesOrThreshold"]]
                if not leaf and not numeric else None,
                float(r["prediction"]),
                float(r["impurity"]),
                None if leaf else float(r["gain"]),
                None if leaf else r["leftChild"],
                None if leaf else r["rightChild"],
            )
        )
    return spark.createDataFrame(rows, NODE_SCHEMA)


def stored_vocabularies(model: PipelineModel, categorical: Sequence[str]) -> dict[str, list[str]]:
    """The training values of each categorical column, in index order, as stored in ``model``."""
    encoder = next((s for s in model.stages if isinstance(s, PipelineModel)), model)
    indexers = [s for s in encoder.stages if isinstance(s, StringIndexerModel)]
    return {c: list(indexer.labels) for c, indexer in zip(categorical, indexers)}


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _category_conditions(column: str, values: list[str], left: Sequence[float]) -> tuple[str, str]:
    """SQL conditions for a category split's left and right branch.

    The index after the last value stands for NULL and values unseen in training, so
    the branch without it lists its values and the other one takes all else.
    """
    sent_left = {int(i) for i in left}
    listed_left = len(values) not in sent_left
    listed = [v for i, v in enumerate(values) if (i in sent_left) == listed_left]
    texts = ", ".join(map(_sql_text, listed))
    inside = f"{column} IN ({texts})" if listed else "false"
    outside = f"({column} IS NULL OR {column} NOT IN ({texts}))" if listed else "true"
    return (inside, outside) if listed_left else (outside, inside)


def leaf_rules(nodes: DataFrame, spec: TreeSpec, vocabularies: dict[str, list[str]]) -> DataFrame:
    """One row per leaf: the conditions on the path from the root, joined by ``AND``, and
    the leaf's prediction.

    A rule is a SQL condition on the columns that the tree was trained on, with category
    values written out, so it can be read by people and applied to raw rows.  Built from
    a node table (at most 2^(depth+1) - 1 rows) and the model's vocabularies.
    """
    spark = nodes.sparkSession
    table = {r["node_id"]: r for r in nodes.collect()}
    columns = [*spec.categorical, *spec.numeric]
    rows = []
    stack = [(0, [])]
    while stack:
        node_id, path = stack.pop()
        r = table[node_id]
        if r["is_leaf"]:
            rows.append((node_id, " AND ".join(path) or "true", len(path), r["prediction"]))
            continue
        column = columns[r["feature"]]
        if r["categories"] is not None:
            left, right = _category_conditions(column, vocabularies[column], r["categories"])
        else:
            left, right = f"{column} <= {r['threshold']}", f"{column} > {r['threshold']}"
        stack.append((r["right_child"], path + [right]))
        stack.append((r["left_child"], path + [left]))
    return spark.createDataFrame(
        rows, "leaf_id int, rule string, conditions int, prediction double"
    )
