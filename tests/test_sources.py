"""Line parsers and the one-pass split writer, on small made-up files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loomkit.session import local_path
from loomkit.sources import connections as cn
from loomkit.sources import points as pt
from loomkit.sources import readings as rd
from loomkit.sources.sinks import read_accepted, read_quarantined, write_split
from loomkit.sources.text_files import read_text_lines, read_text_records
from loomkit.streaming.runner import setting


def lines(spark, rows):
    return spark.createDataFrame(
        [(f, i + 1, line) for i, (f, line) in enumerate(rows)], "file_name string, line_no bigint, line string"
    )


def test_hvac_headers_anywhere_and_numeric_comparison(spark):
    df = lines(spark, [
        ("hvac/a.csv", "3/1/2026,0:09:06,66,100,16,16,3"),
        ("hvac/a.csv", "Date,Time,TargetTemp,ActualTemp,System,SystemAge,BuildingID"),
        ("hvac/a.csv", "3/1/2026, 0:20:41, 61, 61, 13, 10, 4"),
        ("hvac/a.csv", "3/1/2026,0:20:41,61,61,13"),
        ("hvac/a.csv", "3/1/2026,0:20:41,61,61,13,10,4,--"),
        ("hvac/a.csv", ""),
        ("hvac/a.csv", "3/1/2026,0:23:57,70,82,3,23,1"),
    ])
    got = rd.labelled_readings(df).orderBy("line_no").collect()
    assert [(r["line_no"], r["label"]) for r in got] == [(1, 1.0), (3, 0.0), (7, 1.0)]
    assert got[1]["reading_time"] == "0:20:41"
    kept = rd.drop_header_lines(df).count()
    assert kept == 6


def test_connections_fields_outcomes_and_labels(spark):
    nums = ",".join(["0"] * 37)
    df = lines(spark, [
        ("connections/train/a.csv", f"0,tcp,http,SF,{nums},normal."),
        ("connections/train/a.csv", f"0,tcp,http,SF,{nums},normal\r"),
        ("connections/new/b.csv", f"1.5e2,udp,private,S0,{nums}  "),
        ("connections/train/a.csv", f"0,tcp,http,SF,{nums[:-2]},?,smurf."),
        ("connections/train/a.csv", f"0,tcp,,SF,{nums},smurf."),
        ("connections/train/a.csv", "0,tcp,http"),
        ("connections/train/a.csv", f"nan,tcp,http,SF,{nums},smurf."),
    ])
    got = cn.labelled_connections(df).orderBy("line_no").collect()
    assert [(r["line_no"], r["outcome"], r["label"], r["part"]) for r in got] == [
        (1, "normal.", 0.0, "train"), (2, "normal", 1.0, "train"), (3, None, 1.0, "new"),
    ]
    assert got[2]["duration"] == 150.0 and len(got[2]["numbers"]) == 37


def test_points_tokens(spark):
    df = spark.createDataFrame(
        [(1, "1 0.5  0 2.25"), (2, " 0 1 2 3 "), (3, "1 nan 0 1"), (4, "1 0.5 0"), (5, ""),
         (6, "0\t1 2 3")],
        "point_id bigint, line string",
    )
    got = pt.read_labeled_points(df, num_features=3).orderBy("point_id").collect()
    assert [(r["point_id"], r["label"], r["features"]) for r in got] == [
        (1, 1.0, [0.5, 0.0, 2.25]), (2, 0.0, [1.0, 2.0, 3.0]),
    ]


def test_split_writer_accounts_for_every_line(spark, scratch):
    df = lines(spark, [
        ("hvac/a.csv", "3/1/2026,0:09:06,66,100,16,16,3"),
        ("hvac/a.csv", "Date,Time"),
        ("hvac/a.csv", "bad"),
        ("hvac/a.csv", ""),
    ])
    parsed = rd.parse_hvac_lines(df)
    path = f"{scratch}/readings"
    write_split(parsed, path, rd.READING_COLUMNS, ["file_name", "line_no", "line"],
                skipped=F.col("is_header"))
    ok = read_accepted(spark, path, rd.READING_COLUMNS)
    bad = read_quarantined(spark, path, ["file_name", "line_no", "line"])
    assert ok.count() == 1 and bad.count() == 2
    assert ok.count() + bad.count() + 1 == df.count()
    assert set(r["reason"] is not None for r in bad.collect()) == {True}


def test_text_files_read_in_pieces_keep_their_line_numbers(spark, scratch):
    files = {f"{name}.csv": [f"{name} line {i}" * (i % 4) for i in range(n)] for name, n in (("a", 700), ("b", 1), ("c", 90))}
    folder = Path(local_path(scratch))
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / name).write_text("".join(f"{line}\n" for line in text))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        rows = read_text_lines(spark, scratch).collect()
    assert len(rows) == sum(map(len, files.values()))
    for name, text in files.items():
        got = sorted((r["line_no"], r["line"]) for r in rows if r["file_name"] == name)
        assert got == list(enumerate(text, 1))


def test_json_documents_are_read_whole(spark, tmp_path):
    (tmp_path / "a.json").write_text('[\n {"page_id": 1, "tag": "H1",\n  "offset_x": 24},\n {"page_id": 2, "tag": "P"}\n]\n')
    rows = read_text_records(spark, str(tmp_path), one_a_line=False).orderBy("page_id").collect()
    assert [(r["page_id"], r["tag"], r["offset_x"]) for r in rows] == [(1, "H1", "24"), (2, "P", None)]
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read_text_records(spark, str(tmp_path)).collect()
