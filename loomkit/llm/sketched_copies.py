"""Near-duplicate documents found by bottom-k sketches.

All shingles are hashed by one function, and a document's sketch keeps the smallest
values.  The smallest values of two documents' union are a fair sample of it, so two
similar documents share most of them.  The steps:

1. Equal shingle sets are taken together.
2. Inverted lists name the sets that retain a value.  A set is listed under its rarest
   values only: so many that two similar sets must meet in one of these lists.
3. Sets that meet are compared, first by bounds on their size and differences, then by
   the share of common values in the sketch of their union.
4. What passes is verified on whole shingle sets.

Sets in a list are not compared pair by pair at first: each is compared with one of them,
and again with another.  Only sets that are still in different groups are then compared
with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loomkit.llm.components import connected_components
from loomkit.llm.tables import read_corpus_table, stored
from loomkit.llm.word_hashes import mix, shingle_sets, text_blocks

SHINGLE_WORDS = 3
SIMILARITY = Fraction(17, 20)
#: Values that a sketch retains.
RETAINED = 64
#: Values of a union's sketch that similar sets share: fewer for one in 10^12 such pairs.
SHARED = 30
#: Rounds in which a list's sets are compared with one of them.
ROUNDS = 3
#: Bits that tell whether a set has an odd number of shingles of a class.
PARITY_BITS = 1024
#: Up to so many 8-byte keys, every executor gets the list of the texts to read again
#: (about 200 MB).  Beyond it, the texts are shuffled to their keys.
KEYS_TO_SEND = 4_000_000
_SALT = np.uint64(0x6A09E667F3BCC909)


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of an array as bytes."""
    data = np.ascontiguousarray(rows)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * np.int32(data.dtype.itemsize * data.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _set_names(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """16 bytes for each set, equal for equal sets: sums of two hashes of its values."""
    names = np.zeros((len(offsets) - 1, 2), dtype=np.uint64)
    for k, salt in enumerate((0xBB67AE8584CAA73B, 0x3C6EF372FE94F82B)):
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(values ^ np.uint64(salt)), dtype=np.uint64)))
        names[:, k] = sums[offsets[1:]] - sums[offsets[:-1]]
    return _binary(names)


def _hashed_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hash values of the shingle sets of blocks of texts, with offsets for each text."""
    for first, stop, hashes, owner in text_blocks(texts):
        shingles, offsets = shingle_sets(hashes, owner, stop - first, SHINGLE_WORDS)
        yield first, stop, mix(shingles ^ _SALT), offsets


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, values, offsets in _hashed_sets(batch.column(2)):
            kept = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = values[a:b]
                kept.append(np.sort(np.partition(own, RETAINED)[:RETAINED] if b - a > RETAINED else own))
            ends = np.concatenate(([0], np.cumsum([len(k) for k in kept]))).astype(np.int32)
            retained = np.concatenate([np.zeros(0, np.uint64), *kept]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:stop], batch.column(1)[first:stop], _set_names(values, offsets),
                 pa.array(np.diff(offsets)), pa.ListArray.from_arrays(ends, pa.array(retained))],
                ["id", "text_key", "set_id", "n_shingles", "sketch"],
            )


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, values, offsets in _hashed_sets(batch.column(0)):
            classes = (values % np.uint64(PARITY_BITS)).astype(np.int64)
            odd = np.zeros((stop - first, PARITY_BITS), np.uint8)
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                odd[row] = np.bincount(classes[a:b], minlength=PARITY_BITS) & 1
            parities = np.packbits(odd, axis=1).view(np.int64)
            lists = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [_set_names(values, offsets), lists.cast(pa.list_(pa.int64())), pa.array(list(parities), pa.list_(pa.int64()))],
                ["set_id", "values", "parities"],
            )


def inverted_lists(sets: DataFrame) -> DataFrame:
    """``(value, set_no)``: the lists in which similar sets meet.

    Two similar sets share at least ``least`` retained values.  So if each is listed
    under all but its ``least - 1`` most frequent values, they have a list in common.
    Values that no other set retains need no list.
    """
    retained = sets.select("set_no", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    held = retained.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    by_set = Window.partitionBy("set_no")
    least = F.least(F.lit(SHARED), F.ceil(F.col("size") * float(SIMILARITY) - 1e-6))
    return (
        retained.join(held, "value")
        .withColumn("alone", F.col("size") - F.count("*").over(by_set))
        .withColumn("place", F.row_number().over(by_set.orderBy("held", "value")))
        .where(F.col("alone") + F.col("place") <= F.col("size") - least + 1)
        .select("value", "set_no")
    )


def _can_be_similar(a: str, b: str) -> Column:
    """False only for sets that can't be: their sizes differ too much, or more classes of
    shingles differ than similar sets have different shingles."""
    num, den = SIMILARITY.numerator, SIMILARITY.denominator
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = sum(
        F.bit_count(F.get(f"{a}.parities", F.lit(k)).bitwiseXOR(F.get(f"{b}.parities", F.lit(k))))
        for k in range(PARITY_BITS // 64)
    )
    return (F.least(n_a, n_b) * den >= F.greatest(n_a, n_b) * num) & (differ * (den + num) <= (n_a + n_b) * (den - num))


def _similar_by_sketch(a: Column, b: Column) -> Column:
    """Whether the sketch of the union has enough values that both sets have."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, RETAINED)
    common = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return common >= F.least(F.lit(SHARED), F.ceil(F.size(union) * float(SIMILARITY) - 1e-6))


def _similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that their union's sketch and then their whole sets show to be similar."""
    for side in ("a", "b"):
        of_side = sets.select(F.col("set_no").alias(side), F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.join(of_side, side)
    pairs = stored(pairs.where(_similar_by_sketch(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b"), "sketched-pairs")
    for side in ("a", "b"):
        of_side = sets.select(F.col("set_no").alias(side), F.col("values").alias(f"values_{side}"))
        pairs = pairs.join(of_side, side)
    common = F.size(F.array_intersect("values_a", "values_b"))
    return (
        pairs.select("a", "b", common.alias("common"), (F.size("values_a") + F.size("values_b")).alias("both"))
        .where(F.col("common") * SIMILARITY.denominator >= SIMILARITY.numerator * (F.col("both") - F.col("common")))
        .select("a", "b")
    )


def _groups_of_sets(sets: DataFrame, lists: DataFrame) -> DataFrame:
    """``(set_no, component)`` of the sets that are similar to another one."""
    members = stored(
        lists.join(sets.select("set_no", "n_shingles", "parities"), "set_no"), "inverted-lists"
    )
    links = labels = None
    first_meeting = F.lit(True)
    for step in range(ROUNDS + 1):
        current = members.withColumn("component", F.col("set_no"))
        if labels is not None:
            current = members.join(labels, "set_no", "left").withColumn("component", F.coalesce("component", "set_no"))
        one = F.min_by(F.struct("set_no", "n_shingles", "component", "parities"), F.xxhash64("set_no", F.lit(step)))
        open_lists = (
            current.groupBy("value")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"), one.alias("one"))
            .where("low < high")
        )
        if step < ROUNDS:
            other, order = open_lists.select("value", "one.*"), F.lit(True)
        else:
            # Close variants meet in most of their lists; the first of these names the pair.
            own = members.groupBy("set_no").agg(F.collect_list("value").alias("listed"))
            current = current.join(open_lists.select("value"), "value", "left_semi").join(own, "set_no")
            other = current = stored(current, "inverted-lists")
            order = F.col("x.set_no") < F.col("y.set_no")
            first_meeting = F.array_min(F.array_intersect("x.listed", "y.listed")) == F.col("x.value")
        x, y = current.alias("x"), other.alias("y")
        pairs = (
            x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.component") != F.col("y.component"))
                   & order & _can_be_similar("x", "y") & first_meeting)
            .select(F.least("x.set_no", "y.set_no").alias("a"), F.greatest("x.set_no", "y.set_no").alias("b"))
            .distinct()
        )
        found = stored(_similar_pairs(pairs, sets), "similar-pairs")
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links).select(F.col("node").alias("set_no"), "component")
    return labels


def sketched_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a document: ``id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of distinct 3-word shingles have a Jaccard
    similarity of 0.85 or more, confirmed on whole sets.  ``component_id`` is the smallest
    id that links reach, the document's own included; the document that has it is
    ``kept``.  A link is missed with a chance of one in 10^12.  No size of a group, text
    or list is capped.

    * A text with fewer than three words is one shingle, the whole sequence.
    * A null or empty text, or one of white space only, has 0 shingles, no links and its
      own id as component, and is kept.
    * Repeated rows and equal texts are one group and each keep their row; of rows with
      the same id, all are kept or none.
    * A null id is ignored when the smallest is taken; a group of null ids only has a null
      component and is kept.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    keyed = docs.select("id", F.xxhash64("text", F.length("text")).alias("text_key"), "text")
    named = stored(
        keyed.mapInArrow(_sketch, f"id {id_type}, text_key long, set_id binary, n_shingles long, sketch array<long>"),
        "sketches",
    )
    distinct = stored(
        named.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .withColumn("set_no", F.monotonically_increasing_id()),
        "sketches",
    )
    lists = stored(inverted_lists(distinct), "inverted-lists")
    lists = lists.join(lists.groupBy("value").count().where("count > 1").select("value"), "value", "left_semi")
    listed = distinct.join(lists.select("set_no").distinct(), "set_no", "left_semi")
    # Whole sets are only read again for what meets another set in a list.
    wanted = stored(listed.select("text_key").distinct(), "texts-to-read")
    if wanted.count() <= KEYS_TO_SEND:
        wanted = F.broadcast(wanted)
    whole = (
        keyed.join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"])
        .select("text").mapInArrow(_whole_sets, "set_id binary, values array<long>, parities array<long>")
        .dropDuplicates(["set_id"])
    )
    sets = stored(listed.join(whole, "set_id"), "shingle-sets")
    groups = _groups_of_sets(sets, lists).join(distinct.select("set_no", "set_id"), "set_no")
    lowest = (
        named.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("low"))
        .join(groups.select("set_id", F.col("component").cast("string")), "set_id", "left")
        .withColumn("component", F.coalesce("component", F.hex("set_id")))
    )
    lowest = lowest.join(lowest.groupBy("component").agg(F.min("low").alias("component_id")), "component")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return named.join(lowest.select("set_id", "component_id"), "set_id", "left").select(
        "id", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``, and which document of each is kept."""
    return sketched_groups(read_corpus_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
