"""Mixing sources to target weights along a training curriculum.

Every source has a share of the training words, and a schedule that says when
in training its words are wanted.  A source's schedule is a straight line from a
starting to an ending weight; its integral is the part of the source's words
that training has asked for by a given time.  Documents of a source stand in a
fixed shuffled order, so each has a place among the source's words, and the
inverse of that integral turns the place into a time.  Sorting by it gives the
training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loomkit.llm.tables import read_corpus_table, stored, word_count

#: Weights of the sources in code-point order, over and over.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Starting and ending weight of each schedule, relative to the source's mean:
#: the first sources fade out, the second stay level, the third fade in.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: A document is taken this often at most.
MAX_EPOCHS = 3
DOCUMENTS_A_BUCKET = 20_000


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    schedules: tuple[tuple[float, float], ...] = SCHEDULES,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Words to take from each source, for one row ``source, source_size`` a source.

    The words of all sources together are shared out by weight.  A source stops
    at ``max_epochs`` times its size, and what it leaves goes to the others by
    weight, until none is above.  That level is found by a few sums over the
    sources; it only ever rises, so it settles after as many steps as there are
    sources at most.
    """
    nth = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (nth + 1).cast("int"))
    sources = stored(
        sizes.select(
            "source", "source_size", pick(weights).alias("weight"),
            pick([a for a, _ in schedules]).alias("begin"), pick([b for _, b in schedules]).alias("end"),
            (F.col("source_size") * max_epochs).cast("double").alias("most"),
        ),
        "mix-sources",
    )
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        used, open_weight = sources.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not open_weight or (total - used) / open_weight <= level:
            break
        level = (total - used) / open_weight
    return sources.withColumn("target", F.least("most", F.lit(level) * F.col("weight"))).drop("most")


def with_training_times(docs: DataFrame, size: str = "size", id_column: str = "doc_id") -> DataFrame:
    """Add ``source_size, target, taken`` and ``times`` to documents with a
    ``source`` and a size in words.

    ``times`` lists when in training, from 0 to 1, each copy of the document is
    read; ``taken`` is its size times their number.  A source's taken words
    miss its target by half a document at most.

    * A null source is a source of its own, after the others.
    * Documents without words take nothing; they are read at most ``MAX_EPOCHS``
      times like any other.
    * Repeated rows each take their own place.  Among equal rows it doesn't
      matter which takes which.
    * Input columns with the names of the added ones are replaced.

    A source of any size is spread over buckets of its shuffled order.  Running
    sums over the buckets and inside each bucket give the places.
    """
    added = ("source_size", "target", "taken", "times")
    count = docs.count()
    buckets = count // DOCUMENTS_A_BUCKET + 1
    shuffled = F.xxhash64(F.col(id_column), F.col(size), F.lit("training order"))
    placed = docs.select(
        F.struct(*(c for c in docs.columns if c not in added)).alias("doc"), F.col(id_column).alias("id"),
        F.col("source"), F.col(size).alias("size"), shuffled.alias("order"),
        F.pmod(F.shiftright(shuffled, 20), F.lit(buckets)).alias("bucket"),
    )
    by_bucket = placed.groupBy("source", "bucket").agg(F.sum("size").alias("_words"))
    before = F.sum("_words").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = by_bucket.select("source", "bucket", F.coalesce(before, F.lit(0)).alias("_offset"), "_words")
    targets = source_targets(offsets.groupBy("source").agg(F.sum("_words").alias("source_size")))
    starts = stored(
        offsets.drop("_words").alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
        .select(F.col("o.source").alias("_source"), F.col("bucket").alias("_at"), "_offset", "source_size", "target",
                "begin", "end"),
        "mix-offsets",
    )
    inside = F.sum("size").over(
        Window.partitionBy("source", "bucket").orderBy("order", "id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        placed.withColumn("_inside", F.coalesce(inside, F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_at")))
    )
    # The copy number e covers the words from e * source_size + place on.
    middle = lambda epoch: (
        F.col("_offset") + F.col("_inside") + F.col("source_size") * epoch + F.col("size") / 2
    )
    # With weights falling or rising from b to c, the part asked for by time t is
    # (b t + (c - b) t^2 / 2) / ((b + c) / 2); this is its inverse.
    b, slope, asked = F.col("begin"), F.col("end") - F.col("begin"), lambda epoch: (
        F.least(F.lit(1.0), middle(epoch) / F.greatest(F.col("target"), F.lit(1e-9))) * (F.col("begin") + F.col("end"))
    )
    time = lambda epoch: asked(epoch) / (b + F.sqrt(F.greatest(F.lit(0.0), b * b + slope * asked(epoch))))
    epochs = F.array(*(F.when(middle(e) <= F.col("target"), time(e)) for e in range(MAX_EPOCHS)))
    return placed.withColumn("times", F.array_compact(epochs)).select(
        "doc.*", "source_size", "target", (F.col("size") * F.size("times")).cast("long").alias("taken"), "times"
    )


def training_order(docs: DataFrame, size: str = "size", id_column: str = "doc_id") -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with
    the time of each copy as ``time``.  The order is a distributed sort."""
    timed = with_training_times(docs, size, id_column)
    kept = [c for c in docs.columns if c in timed.columns and c != "time"]
    return timed.select(*kept, F.explode("times").alias("time")).orderBy("time", id_column)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target,
    taken`` and the reading ``times``, sorted by the first time; documents left
    out come last."""
    docs = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    timed = with_training_times(stored(docs, "mix-sizes"))
    return timed.select("doc_id", "size", "source_size", "target", "taken", "times").orderBy(
        F.get("times", F.lit(0)).asc_nulls_last(), "doc_id"
    )
