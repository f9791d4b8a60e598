"""Column functions: number parsing, code points, tokens and term hashing."""

from __future__ import annotations

from collections import Counter

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from loomkit.functions.numbers import parse_decimal, parse_int, parse_number
from loomkit.functions.text import code_point_sum
from loomkit.operators.features import hashed_term_counts, tokenize

TERMS = ["", "a", "abcde", "121", "title", "H1", "é", "日本語", "🙂x"]


def test_hashed_counts_agree_with_hashing_tf(spark):
    rows = [(1, ["14", "", "13", "14"]), (2, []), (3, ["a", None, "a"]), (4, None), (5, TERMS)]
    df = spark.createDataFrame(rows, "id int, tokens array<string>")
    for buckets in (100, 1 << 18):
        counted = hashed_term_counts(df, "tokens", buckets)
        plan = counted._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan
        bucket_of = HashingTF(numFeatures=buckets).indexOf
        for r in counted.collect():
            want = Counter(bucket_of(t) for t in r["tokens"] or [] if t is not None)
            assert list(zip(r["buckets"], r["counts"])) == sorted(want.items()), r["id"]


def test_code_point_sum(spark):
    df = spark.createDataFrame([("H1",), ("é",), ("🙂",), ("",), (None,), ("TITLE",)], "s string")
    got = [r[0] for r in df.select(code_point_sum(F.col("s"))).collect()]
    assert got == [121, 233, 128578, 0, None, 84 + 73 + 84 + 76 + 69]


def test_number_parsers(spark):
    values = ["+5", "007", "-0", "2147483648", "5 ", "1e3", "nan", "inf", "?", "", ".5", "5.",
              "-1.5E-2", " 24", "24.0", "auto", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(
        parse_int(F.col("s")).alias("i"), parse_number(F.col("s")).alias("n"),
        parse_decimal(F.col("s")).alias("d"),
    ).collect()
    ints = [r["i"] for r in got]
    nums = [r["n"] for r in got]
    decs = [r["d"] for r in got]
    assert ints == [5, 7, 0, None, None, None, None, None, None, None, None, None, None, None,
                    None, None, None]
    assert nums == [5.0, 7.0, -0.0, 2147483648.0, None, 1000.0, None, None, None, None, 0.5, 5.0,
                    -0.015, None, 24.0, None, None]
    assert decs[13] == 24.0 and decs[14] == 24.0 and decs[15] is None and decs[9] is None
    assert decs[5] is None  # no exponent in a decimal offset


def test_tokenize_rules(spark):
    texts = [" 14 13", "14  13", "", "  ", "A\tB ", "12\t4", "x\x0by", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, s string")
    got = {r["id"]: r["tokens"] for r in tokenize(df, "s").collect()}
    assert got[0] == ["", "14", "13"]
    assert got[1] == ["14", "", "13"]
    assert got[2] == [""]
    assert got[3] == []
    assert got[4] == ["a", "b"]
    assert got[5] == ["12", "4"]
    assert got[6] == ["x", "y"]
    assert got[7] is None
