"""Text and JSON files written and read back; names and lines are made up for the tests."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from loomkit.session import local_path
from loomkit.sources.tables import ELEMENT_TEXTS
from loomkit.sources.text_files import (
    read_text_lines,
    read_text_records,
    write_text_lines,
    write_text_records,
)
from loomkit.streaming.runner import setting

LINES = "file_name string, line_no bigint, line string"


def test_files_come_back_line_by_line_under_their_names(spark, scratch):
    names = ["a b+c%41/ü=1.txt", "logs/2026/x.csv", "logs/y", "12"]
    rows = [(n, i, f"{n} zeile {i}" if i % 5 else "") for n in names for i in range(1, 40 if n != "12" else 2000)]
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        write_text_lines(spark.createDataFrame(rows, LINES).repartition(7), scratch)
    folder = Path(local_path(scratch))
    assert (folder / "12").read_text() == "".join(f"{r[2]}\n" for r in rows if r[0] == "12")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        assert sorted(map(tuple, read_text_lines(spark, scratch).collect())) == sorted(rows)
    alone = read_text_lines(spark, f"{scratch}/logs/2026/x.csv").collect()
    assert sorted(r["line_no"] for r in alone) == list(range(1, 40))
    assert {r["file_name"] for r in alone} == {"x.csv"}


def test_all_three_line_ends_count(spark, scratch):
    folder = Path(local_path(scratch))
    folder.mkdir(parents=True)
    (folder / "mixed.txt").write_bytes(b"one\ntwo\rthree\r\n\n six \n\rlast")
    got = sorted((r["line_no"], r["line"]) for r in read_text_lines(spark, scratch).collect())
    assert got == list(enumerate(["one", "two", "three", "", " six ", "", "last"], 1))


@pytest.mark.parametrize("name", ["../x", "/x", "a//b", "a/", "", ".hidden", "a/_b", None])
def test_unusable_names_are_errors(spark, scratch, name):
    with pytest.raises(Exception, match="not a usable file name"):
        write_text_lines(spark.createDataFrame([(name, 1, "x")], LINES), scratch)


def test_missing_paths_are_errors(spark, scratch):
    with pytest.raises(AnalysisException):
        read_text_lines(spark, f"{scratch}/none")
    with pytest.raises(AnalysisException):
        read_text_records(spark, f"{scratch}/none", one_a_line=False)


def test_json_documents_are_read_once(spark, scratch):
    records = spark.range(2000).selectExpr("id AS page_id", "'P' AS tag", "'24' AS offset_x", "'7.50' AS offset_y", "'x' AS text")
    write_text_records(records, scratch)
    size = sum(f.stat().st_size for f in Path(local_path(scratch)).glob("part-*"))

    def bytes_read() -> int:
        return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    before = bytes_read()
    rows = read_text_records(spark, scratch, one_a_line=False).collect()
    assert {(r["offset_x"], r["offset_y"]) for r in rows} == {("24", "7.50")} and len(rows) == 2000
    assert bytes_read() - before < 3 * size


def test_json_documents_in_other_encodings_are_errors(spark, scratch):
    folder = Path(local_path(scratch))
    folder.mkdir(parents=True)
    (folder / "a.json").write_bytes('[{"page_id": 1, "offset_x": 24}]'.encode("utf-16"))
    with pytest.raises(Exception, match="MALFORMED"):
        read_text_records(spark, scratch, one_a_line=False).collect()


def test_no_records_and_broken_files(spark, scratch):
    write_text_records(spark.createDataFrame([], ELEMENT_TEXTS), f"{scratch}/none")
    assert read_text_records(spark, f"{scratch}/none", one_a_line=False).collect() == []
    folder = Path(local_path(scratch)) / "broken"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text('[{"page_id": 1}, {"page_id"')
    with pytest.raises(Exception, match="MALFORMED"):
        read_text_records(spark, str(folder), one_a_line=False).collect()
