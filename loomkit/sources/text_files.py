"""Readers and writers for text and JSON files, in the columns of the line and text tables.

A table of lines holds many files.  ``write_text_lines`` writes each as a file of
its own and ``read_text_lines`` reads them back.  Both split large files over many
tasks; only joining a file's sorted pieces, a copy of bytes, is one task's work,
since a file takes one writer.
"""

from __future__ import annotations

import math
import shutil
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.session import make_folder, new_run_dir, shared_dir, storage_path
from loomkit.sources.files import ReplacedFile, open_storage
from loomkit.sources.tables import ELEMENT_TEXTS

#: Records in one JSON file: a file is parsed as a whole by one task.
RECORDS_PER_FILE = 50_000
#: Names that a reader would skip or that lead out of the folder: empty parts, and parts
#: that start with a dot or an underscore.
UNUSABLE_NAME = r"(^|/)([._]|/|\z)"
#: A number as JSON writes it.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


# ---------------------------------------------------------------- lines


def _copy_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each ``target`` as the bytes of its ``parts`` in turn."""
    for batch in batches:
        for row in batch.to_pylist():
            with ReplacedFile(row["target"]) as out:
                for part in row["parts"]:
                    fs, path = open_storage(part["path"])
                    with fs.open_input_stream(path, compression=None) as source:
                        shutil.copyfileobj(source, out, 1 << 20)
        yield batch.select(["target"])


def write_text_lines(lines: DataFrame, folder: str) -> None:
    """Write ``file_name, line_no, line`` as UTF-8 text files below ``folder``, each line
    followed by a line feed.

    Names are paths below the folder; a name that readers skip, or that leads out of
    the folder, is an error.  Lines are sorted in ranges, so a file with most lines is
    cut into pieces for many tasks, and each file's pieces are then joined.
    """
    spark = lines.sparkSession
    make_folder(spark, folder)
    pieces = new_run_dir(spark, "text_pieces")
    name = F.col("file_name")
    usable = F.when(~name.rlike(UNUSABLE_NAME), name).otherwise(
        F.raise_error(F.concat(F.lit("not a usable file name: "), F.coalesce(name, F.lit("NULL"))))
    )
    ranged = lines.select(usable.alias("file_name"), "line_no", "line").repartitionByRange("file_name", "line_no")
    (
        ranged.sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.partitionBy("file_name").text(pieces, lineSep="\n")
    )
    written = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(pieces)
    part = F.struct(
        F.regexp_extract("path", r"/part-([0-9]+)[^/]*\z", 1).cast("int").alias("number"), "path"
    )
    escaped = F.regexp_extract("path", r"/file_name=([^/]*)/[^/]*\z", 1)
    files = written.groupBy(_decoded(escaped).alias("file_name")).agg(F.sort_array(F.collect_list(part)).alias("parts"))
    files = files.select(F.concat(F.lit(folder.rstrip("/") + "/"), "file_name").alias("target"), "parts")
    tasks = max(1, min(files.count(), 8 * spark.sparkContext.defaultParallelism))
    files.repartition(tasks).mapInArrow(_copy_joined, "target string").count()


def _decoded(escaped: Column) -> Column:
    """Text with ``%XX`` escapes, in which a plus sign is itself."""
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` of a text file, or of all files in a folder and the
    folders below it.

    ``file_name`` is the path below the folder, or the name of a single file.  Lines end
    at a line feed, a carriage return or both together, and count from 1 in each file.
    Names that start with a dot or an underscore are skipped, as Spark does; a path that
    can't be read is an error.

    Spark reads a large file in pieces: rows are numbered inside their piece and shifted
    by the lines of the pieces before it, so no task ever holds a whole file.  The lines
    are checkpointed, since a second scan could cut the files elsewhere.
    """
    shared_dir(spark)
    text = spark.read.option("recursiveFileLookup", True).text(path)
    root, is_folder = storage_path(spark, path)
    below = root.rstrip("/") if is_folder else root.rpartition("/")[0]
    on_storage = F.regexp_replace(_decoded(F.col("_metadata.file_path")), "^[^:/]+:(//[^/]*)?", "")
    lines = text.select(
        F.substring(on_storage, F.lit(len(below) + 2), F.length(on_storage)).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    ).checkpoint()
    pieces = lines.groupBy("file_name", "_start").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    shifts = pieces.select("file_name", "_start", (before - F.col("_first") + 1).alias("_shift"))
    return lines.join(shifts, ["file_name", "_start"]).select(
        "file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line"
    )


# ---------------------------------------------------------------- JSON records


def _json_text(value: Column) -> Column:
    """``value`` as JSON: the only item of an array, without the brackets."""
    array = F.to_json(F.array(value))
    return F.substring(array, F.lit(2), F.length(array) - 2)


def _json_offset(value: Column) -> Column:
    """A number as it stands, without quotes; other text quoted."""
    return F.when(value.rlike(JSON_NUMBER), value).otherwise(_json_text(value))


def _in_brackets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The objects of a partition as the lines of one JSON array."""
    lead = "["
    for batch in batches:
        if batch.num_rows:
            leads = pa.array([lead] + [","] * (batch.num_rows - 1))
            joined = pc.binary_join_element_wise(leads, batch.column(0).cast(pa.string()), "")
            yield pa.RecordBatch.from_arrays([joined], ["value"])
            lead = ","
    yield pa.RecordBatch.from_arrays([pa.array(["[]" if lead == "[" else "]"])], ["value"])


def write_text_records(records: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write element text records as JSON files, each one array of objects.

    Offsets that are JSON numbers as they stand are written without quotes.  An
    existing folder is an error.
    """
    columns = {
        "page_id": _json_text(F.col("page_id")),
        "tag": _json_text(F.col("tag")),
        "offset_x": _json_offset(F.col("offset_x")),
        "offset_y": _json_offset(F.col("offset_y")),
        "text": _json_text(F.col("text")),
    }
    fields = [part for name, value in columns.items() for part in (F.lit(f', "{name}": '), value)]
    objects = records.select(F.concat(F.lit('{"page_id": '), *fields[1:], F.lit("}")).alias("value"))
    files = max(1, math.ceil(records.count() / records_per_file))
    objects.repartition(files).mapInArrow(_in_brackets, "value string").write.text(folder, lineSep="\n")


def read_text_records(spark: SparkSession, path: str, one_a_line: bool = True) -> DataFrame:
    """Element text records of JSON files: one object a line, or else whole
    documents that hold an object or an array of them, in UTF-8.  Offsets may be
    written as numbers or as text; both are kept as text, as in the table.  A record
    that can't be read is an error; an empty file has no records.  Only a file's first
    document is read.

    A whole document is read as one line that ends at a NUL, which JSON never holds.
    Spark's ``multiLine`` would go back to the file for each number kept as text."""
    whole = {} if one_a_line else {"lineSep": "\0"}
    return spark.read.schema(ELEMENT_TEXTS).options(**whole).json(path, mode="FAILFAST")
