"""Shards of bounded size by extendible hashing.

Every document has a 64-bit hash.  A shard holds the documents whose hashes
begin with the same bits.  Shards start with no bits, and only one that is over
the size limit is split, on the next bit.  The directory maps hash prefixes to
shards, so a new document's shard is found without looking at the others.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.tables import read_corpus_table, stored
from loomkit.operators.sequence import number_within_groups

SHARD_BYTES = 64 << 20
#: Bits looked at beyond those that even sizes would need.
SPARE_BITS = 4


def _first_bits(hashes: str, bits: int) -> Column:
    return F.shiftrightunsigned(hashes, 64 - bits) if bits else F.lit(0).cast("long")


def shard_directory(hashed: DataFrame, depth: int, bits: int, shard_bytes: int) -> DataFrame:
    """Directory of rows with ``hash`` and ``bytes``: one row for each value
    ``slot`` of the first ``bits`` bits that occurs.

    ``shard`` is the shortest prefix of at least ``depth`` bits whose rows are
    within the limit.  It is null for a slot that is over the limit itself;
    ``one_hash`` tells whether more bits could still part such a slot's rows.
    """
    slots = hashed.groupBy(_first_bits("hash", bits).alias("slot")).agg(
        F.sum("bytes").alias("bytes"), (F.min("hash") == F.max("hash")).alias("one_hash")
    )
    slots = stored(slots, "shard-slots")
    prefixes = slots.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(bits)))).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(slot, {bits} - depth)")
    )
    sizes = prefixes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
    name = F.when(F.col("depth") == 0, "all").otherwise(F.expr("right(lpad(bin(prefix), 64, '0'), depth)"))
    fitting = (
        prefixes.join(sizes.where(F.col("shard_bytes") <= shard_bytes), ["depth", "prefix"])
        .groupBy("slot").agg(F.min(F.struct("depth", name.alias("shard"), "shard_bytes")).alias("found"))
    )
    return slots.join(fitting, "slot", "left").select(
        "slot", "one_hash", F.col("bytes").alias("slot_bytes"), "found.shard", "found.shard_bytes"
    )


def _numbered(rows: DataFrame, shard_bytes: int) -> DataFrame:
    """Cut rows of one hash into runs within the limit, at least one row each."""
    rows = number_within_groups(
        rows.withColumn("_row", F.monotonically_increasing_id()), "hash", "_row", "_number"
    )
    run_rows = F.greatest(F.lit(1), F.floor(F.lit(shard_bytes) / F.col("bytes")))
    run = F.floor(F.col("_number") / run_rows)
    last = F.col("slot_bytes") / F.col("bytes") - run * run_rows
    return rows.withColumns({
        "shard": F.concat(F.expr("lpad(bin(hash), 64, '0')"), F.lit("-"), run.cast("string")),
        "shard_bytes": (F.least(run_rows, last) * F.col("bytes")).cast("long"),
    })


def with_shards(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Add ``shard``, the hash bits its documents begin with, such as ``0110``,
    and its ``shard_bytes`` to every document.

    No shard holds more than the limit in UTF-8 text, but for a single document
    that is larger by itself.  The hash covers id and text.  Rows equal in both
    have a hash that no bit can part; where they are over the limit together
    they are numbered and cut into runs, named ``<hash>-0``, ``<hash>-1`` and so
    on.  Null and empty texts have 0 bytes.  Columns of these names in the input
    are replaced.
    """
    names = [c for c in docs.columns if c not in ("shard", "shard_bytes")]
    rest = docs.select(
        F.struct(*names).alias("doc"),
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("hash"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("bytes"),
    )
    total = rest.agg(F.sum("bytes")).first()[0] or 0
    depth, step, placed = 0, math.ceil(math.log2(total / shard_bytes + 1)) + SPARE_BITS, []
    while True:
        bits = min(64, depth + step)
        directory = stored(shard_directory(rest.select("hash", "bytes"), depth, bits, shard_bytes), "shard-directory")
        found = rest.withColumn("slot", _first_bits("hash", bits)).join(directory, "slot")
        placed.append(found.where("shard is not null"))
        left = {r[0] for r in directory.where("shard is null").select("one_hash").distinct().collect()}
        if True in left:
            placed.append(_numbered(found.where("shard is null and one_hash"), shard_bytes))
        if False not in left:
            break
        rest = found.where("shard is null and not one_hash").select(*rest.columns)
        depth, step = bits, 8
    return reduce(DataFrame.unionByName, [p.select("doc.*", "shard", "shard_bytes") for p in placed])


def write_shards(docs: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Write the documents as Parquet, one folder and one file a shard."""
    with_shards(docs, shard_bytes).repartition("shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document: ``doc_id, shard, shard_bytes``."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_shards(docs).drop("text")
