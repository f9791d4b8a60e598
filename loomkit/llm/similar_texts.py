"""Near-duplicate documents: an exact join on the Jaccard similarity of their
word shingles.

The join indexes *prefixes* of each document's shingles, rarest first.  Two
similar documents share most shingles, so they share one even among the few
rarest of each.  Shingles that only few documents hold are indexed alone.
Shingles of many documents would put too many documents under one key, so
neighbouring pairs of them are indexed instead, over a longer prefix.  Whatever
meets under a key is then verified on its whole shingle sets.

Large groups of copies are not compared pair by pair.  Each key's documents are
first compared with the most ordinary document under that key; what this links
is one component already, and only pairs of different components are left to
compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loomkit.llm.components import connected_components
from loomkit.llm.tables import read_corpus_table, stored
from loomkit.llm.word_hashes import mix, shingle_sets, text_blocks

SHINGLE_WORDS = 5
SIMILARITY = Fraction(4, 5)
#: Shingles that more documents hold are indexed in pairs.
RARE = 50
#: Comparisons with one document a key before what is left is compared in full.
PIVOT_STEPS = 2
#: Share of all possible shingles that the first filter looks at.
SAMPLE = Fraction(2, 5)
#: Shingle occurrences that one task of the first filter counts.
OCCURRENCES_A_TASK = 2_000_000
#: Up to so many 8-byte keys, every executor gets the list of the texts to read
#: again (about 200 MB).  Beyond it, the texts are shuffled to their keys.
BROADCAST_KEYS = 4_000_000
_FLUSH = 3_000_000
#: Bits of the parities that every index row carries, and of those for the pairs
#: that comparisons with single documents leave.
PARITY_BITS = 256
FINE_PARITY_BITS = 1024


def _set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 16-byte name for each shingle set, the same for equal sets."""
    ids = np.zeros((len(offsets) - 1, 2), dtype=np.uint64)
    for k, salt in enumerate((0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179)):
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(salt)), dtype=np.uint64)))
        ids[:, k] = sums[offsets[1:]] - sums[offsets[:-1]]
    return ids


def _binary(ids: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(ids)
    width = data.dtype.itemsize * data.shape[1]
    offsets = np.arange(0, (len(data) + 1) * width, width, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, hashes, owner in text_blocks(batch.column(2)):
            shingles, offsets = shingle_sets(hashes, owner, stop - first, SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:stop], batch.column(1)[first:stop], _binary(_set_ids(shingles, offsets)),
                 pa.array(np.diff(offsets))],
                ["id", "text_key", "set_id", "n_shingles"],
            )


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[bytes] = set()
    for batch in batches:
        for first, stop, hashes, owner in text_blocks(batch.column(0)):
            shingles, offsets = shingle_sets(hashes, owner, stop - first, SHINGLE_WORDS)
            names = _binary(_set_ids(shingles, offsets))
            lists = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(shingles.view(np.int64)))
            fresh = []
            for row, name in enumerate(names.to_pylist()):
                if name not in seen:
                    seen.add(name)
                    fresh.append(row)
            take = pa.array(fresh, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [names.take(take), lists.take(take).cast(pa.list_(pa.int64())),
                 *(pa.array(list(_parities(shingles, offsets, bits)[fresh]), pa.list_(pa.int64()))
                   for bits in (PARITY_BITS, FINE_PARITY_BITS))],
                ["set_id", "shingles", "parities", "fine_parities"],
            )


def _parities(shingles: np.ndarray, offsets: np.ndarray, classes: int) -> np.ndarray:
    """A bit for each set and class: whether the number of the set's shingles in
    the class is odd.  Sets that differ in few shingles differ in few bits."""
    bits = np.zeros((len(offsets) - 1, classes), dtype=np.uint8)
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        bits[row] = np.bincount((shingles[a:b] % np.uint64(classes)).astype(np.int64), minlength=classes) & 1
    return np.packbits(bits, axis=1).view(np.int64)


def _sampled_occurrences(buckets: int):
    """Shingle occurrences packed by bucket of the shingle.

    Each row holds the shingles of one bucket and the number of the set that
    has each.  A shingle that several sets of one task share is sent once, for
    no set: it already counts as shared for all of them.  Further rows name
    the sets themselves, with the shared shingles that each still misses.
    """
    limit = np.uint64(int(SAMPLE * (1 << 64)) - 1)

    def pack(names, sizes, shingles, owner, part) -> Iterator[pa.RecordBatch]:
        _, first = np.unique(names, axis=0, return_index=True)
        fresh = np.zeros(len(names), dtype=bool)
        fresh[first] = True
        keep = fresh[owner]
        shingles, owner = shingles[keep], owner[keep]
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        new = np.ones(len(shingles), dtype=bool)
        new[1:] = shingles[1:] != shingles[:-1]
        starts = np.flatnonzero(new)
        holders = np.diff(np.concatenate((starts, [len(shingles)])))
        have = np.bincount(owner[np.repeat(holders > 1, holders)], minlength=len(names))
        sampled = np.bincount(owner, minlength=len(names))
        spare = sizes - (sizes * SIMILARITY.numerator + SIMILARITY.denominator - 1) // SIMILARITY.denominator
        missing = np.where(fresh & (sizes > 0), sampled - spare - have, _NEVER)
        value, who = shingles[starts], np.where(holders > 1, -1, owner[starts]).astype(np.int32)
        bucket = ((value >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        value, who, bucket = value.astype(np.uint32)[order], who[order], bucket[order]
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        rows = [(part, part % buckets, names.tobytes(), missing.astype(np.int64).tobytes(), True)]
        rows += [(part, b, value[cuts[b] : cuts[b + 1]].tobytes(), who[cuts[b] : cuts[b + 1]].tobytes(), False)
                 for b in range(buckets) if cuts[b + 1] > cuts[b]]
        types = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _PACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, rows, size = TaskContext.get().partitionId() << 12, [], 0, 0
        for batch in batches:
            for first, stop, hashes, owner in text_blocks(batch.column(0)):
                shingles, offsets = shingle_sets(hashes, owner, stop - first, SHINGLE_WORDS)
                of = np.repeat(np.arange(stop - first), np.diff(offsets))
                chosen = shingles <= limit
                held.append((_set_ids(shingles, offsets), np.diff(offsets), shingles[chosen], of[chosen] + rows))
                rows, size = rows + stop - first, size + int(chosen.sum())
                if size >= _FLUSH:
                    yield from pack(*map(np.concatenate, zip(*held)), part)
                    part, held, rows, size = part + 1, [], 0, 0
        if held:
            yield from pack(*map(np.concatenate, zip(*held)), part)

    return run


_PACKED = ["part", "bucket", "a", "b", "names"]
_PACKED_SCHEMA = "part long, bucket int, a binary, b binary, names boolean"
#: Missed shingles of a set that is empty or listed elsewhere.
_NEVER = 1 << 40


def _shared_by_part(table: pa.Table) -> pa.Table:
    """For one bucket: which sets of each part share shingles with another part's,
    and how many."""
    packed = table.filter(pa.compute.invert(table.column("names")))
    parts = packed.column("part").to_numpy()
    values = [np.frombuffer(v.as_buffer(), np.uint32) for v in packed.column("a")]
    sizes = [len(v) for v in values]
    value = np.concatenate([np.zeros(0, np.uint32), *values])
    who = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(v.as_buffer(), np.int32) for v in packed.column("b"))])
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    shared = np.zeros(len(value), dtype=bool)
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    rows, at = [], 0
    for part, size in zip(parts.tolist(), sizes):
        sets = who[at : at + size][shared[at : at + size]]
        sets, counts = np.unique(sets[sets >= 0], return_counts=True)
        rows.append((part, 0, sets.astype(np.int32).tobytes(), counts.astype(np.int64).tobytes(), False))
        at += size
    types = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.bool_())
    found = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
    return pa.concat_tables([table.filter(table.column("names")), pa.table(found, names=_PACKED)])


def _complete_sets(table: pa.Table) -> pa.Table:
    """For one part: the sets that miss nothing, given what all buckets found."""
    names, missing = None, None
    for row in table.filter(table.column("names")).to_pylist():
        names = np.frombuffer(row["a"], np.uint64).reshape(-1, 2)
        missing = np.frombuffer(row["b"], np.int64).copy()
    for row in table.filter(pa.compute.invert(table.column("names"))).to_pylist():
        missing[np.frombuffer(row["a"], np.int32)] -= np.frombuffer(row["b"], np.int64)
    return pa.table({"set_id": _binary(names[missing <= 0])})


def _sets_with_company(texts: DataFrame, n_shingles: int) -> DataFrame:
    """``set_id`` of the sets that can have a similar one at all.

    A document similar to another shares all but a fifth of its shingles.
    So among any selection of its shingles, at most that many may belong to no
    other document.  This is counted on a fixed share of all possible shingles.
    """
    buckets = int(n_shingles * SAMPLE) // OCCURRENCES_A_TASK + 1
    return (
        texts.mapInArrow(_sampled_occurrences(buckets), _PACKED_SCHEMA)
        .groupBy("bucket").applyInArrow(_shared_by_part, _PACKED_SCHEMA)
        .groupBy("part").applyInArrow(_complete_sets, "set_id binary").distinct()
    )


def _index(sets: DataFrame) -> DataFrame:
    """``(key, set_no, n, alone, parities)``: the keys under which each set is found.

    ``alone`` counts the shingles that no other set holds.
    """
    shingles = sets.select("set_no", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = shingles.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    by_set = Window.partitionBy("set_no")
    ranked = (
        shingles.join(held, "shingle")
        .withColumn("frequent", F.col("held") > RARE)
        .withColumn("order", F.struct("frequent", F.when(~F.col("frequent"), F.col("held")), "shingle"))
        .withColumn("alone", F.col("n") - F.count("*").over(by_set))
        .withColumn("n_frequent", F.count_if("frequent").over(by_set))
        .withColumn("place", F.row_number().over(by_set.orderBy("order")))
        .withColumn("next", F.lead("shingle").over(by_set.orderBy("order")))
    )
    least = F.ceil(F.col("n") * SIMILARITY.numerator / SIMILARITY.denominator)
    single = ranked.where(~F.col("frequent") & (F.col("alone") + F.col("place") <= F.col("n") - least + 1)).select(
        F.col("shingle").alias("key"), "set_no", "n", "alone"
    )
    # Similar sets that share frequent shingles only have at least 0.6 n - 1
    # neighbouring pairs in common, so the first n_frequent - 0.6 n + 1 meet.
    nth_frequent = F.col("place") - (F.col("n") - F.col("alone") - F.col("n_frequent"))
    pairs = ranked.where(
        F.col("frequent") & F.col("next").isNotNull()
        & (nth_frequent <= F.col("n_frequent") - F.floor(F.col("n") * 0.6) + 2)
    ).select(F.xxhash64("shingle", "next").alias("key"), "set_no", "n", "alone")
    return single.unionByName(pairs).join(sets.select("set_no", "parities"), "set_no")


def _can_match(a: str, b: str, parity_bits: int):
    """False only for pairs that can't be similar, by their sizes, the shingles that
    no other set holds, and the parities in which they differ."""
    n_a, n_b, alone_a, alone_b = (F.col(f"{x}.{c}") for c in ("n", "alone") for x in (a, b))
    most = F.least(n_a - alone_a, n_b - alone_b)
    differ = sum(
        F.bit_count(F.get(f"{a}.parities", F.lit(k)).bitwiseXOR(F.get(f"{b}.parities", F.lit(k))))
        for k in range(parity_bits // 64)
    )
    num, den = SIMILARITY.numerator, SIMILARITY.denominator
    return (most * den >= num * F.greatest(n_a + alone_b, n_b + alone_a)) & (
        differ * (den + num) <= (n_a + n_b) * (den - num)
    )


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar."""
    left = sets.select(F.col("set_no").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("set_no").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(left, "a").join(right, "b")
        .withColumn("common", common)
        .where(
            F.col("common") * SIMILARITY.denominator
            >= SIMILARITY.numerator * (F.size("sa") + F.size("sb") - F.col("common"))
        )
        .select("a", "b")
    )


def _linked_sets(sets: DataFrame) -> DataFrame:
    """``(set_no, component)`` of the sets that are similar to another one."""
    index = stored(_index(sets), "shingle-index")
    links, labels = None, None
    for step in range(PIVOT_STEPS + 1):
        current = index.withColumn("component", F.col("set_no"))
        if labels is not None:
            current = (
                index.join(labels, "set_no", "left")
                .withColumn("component", F.coalesce("component", "set_no"))
            )
        open_keys = (
            current.groupBy("key")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                 F.min(F.struct("alone", F.xxhash64("set_no", F.lit(step)), "set_no", "n", "component", "parities")).alias("pivot"))
            .where("low < high")
        )
        if step < PIVOT_STEPS:
            other = open_keys.select("key", "pivot.*")
        else:
            # Many variants of one text may be left that are almost similar and
            # share most keys.  The fine parities tell nearly all of them apart.
            fine = sets.select("set_no", F.col("fine_parities").alias("parities"))
            current = current.drop("parities").join(open_keys.select("key"), "key", "left_semi").join(fine, "set_no")
            other = current = stored(current, "shingle-index")
        x, y = current.alias("x"), other.alias("y")
        order = F.col("x.set_no") < F.col("y.set_no") if step == PIVOT_STEPS else F.lit(True)
        parity_bits = PARITY_BITS if step < PIVOT_STEPS else FINE_PARITY_BITS
        pairs = (
            x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
                   & order & _can_match("x", "y", parity_bits))
            .select(F.least("x.set_no", "y.set_no").alias("a"), F.greatest("x.set_no", "y.set_no").alias("b"))
            .distinct()
        )
        found = stored(_verified(pairs, sets), "similar-pairs")
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links).select(F.col("node").alias("set_no"), "component")
    return labels


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a document: ``id, n_shingles, component_id``.

    Two documents are linked when their sets of distinct 5-word shingles have a
    Jaccard similarity of 0.8 or more; ``component_id`` is the smallest id that
    links reach, the document's own included.  Every link counts: no group size,
    number of partners or length is capped.

    * A text with fewer than five words is one shingle, the whole sequence.
    * A null or empty text, or one of white space only, has 0 shingles, no
      links and its own id as component.
    * Repeated rows and equal texts are one group and each keep their row.
    * A null id is ignored when the smallest is taken; a group of null ids only
      has a null component.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    keyed = docs.select("id", F.xxhash64("text", F.length("text")).alias("text_key"), "text")
    named = stored(
        keyed.mapInArrow(
            _name_sets, f"id {docs.schema['id'].dataType.simpleString()}, text_key long, set_id binary, n_shingles long"
        ),
        "shingle-sets",
    )
    total = named.agg(F.sum("n_shingles")).first()[0] or 0
    company = stored(_sets_with_company(docs.select("text"), total), "similar-candidates")
    wanted = (
        named.join(company, "set_id", "left_semi").groupBy("set_id").agg(F.min("text_key").alias("text_key"))
        .select("text_key").distinct()
    )
    wanted = stored(wanted, "similar-candidates")
    if wanted.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    sets = stored(
        keyed.select("text_key", "text").join(wanted, "text_key", "left_semi")
        .select("text").mapInArrow(
            _whole_sets, "set_id binary, shingles array<long>, parities array<long>, fine_parities array<long>"
        )
        .groupBy("set_id").agg(*(F.first(c).alias(c) for c in ("shingles", "parities", "fine_parities")))
        .withColumn("set_no", F.monotonically_increasing_id()),
        "shingle-sets",
    )
    labels = _linked_sets(sets).join(sets.select("set_no", "set_id"), "set_no")
    labels = labels.select("set_id", F.col("component").cast("string"))
    lowest = (
        named.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("low"))
        .join(labels, "set_id", "left")
        .withColumn("component", F.coalesce("component", F.hex("set_id")))
    )
    lowest = lowest.join(lowest.groupBy("component").agg(F.min("low").alias("component_id")), "component")
    return named.join(lowest.select("set_id", "component_id"), "set_id", "left").select(
        F.col("id"), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group the first row in
    stored order stays, whatever its ``doc_id``.  ``docs`` must be a stored table.
    """
    rows = docs.select(F.struct("*").alias("doc"), "text", F.monotonically_increasing_id().alias("row"))
    first = similar_groups(rows, "row").where("id = component_id").select(F.col("id").alias("row"))
    return rows.join(stored(first, "distinct-documents"), "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: ``doc_id, n_shingles, component_id``."""
    groups = similar_groups(read_corpus_table(spark, tables_dir, "documents"))
    return groups.withColumnRenamed("id", "doc_id")
