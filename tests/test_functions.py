"""Load rules and calendar expressions on boundary values."""

import pytest
from pyspark.sql import functions as F

from tunestar.functions import numeric
from tunestar.functions.calendar import hour_band
from tunestar.functions.text import blank_to_null, clean_text, cut_to_bytes
from tunestar.session import prepare


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_to_null(spark):
    assert _one(spark, ["", "   ", "\t", "\r\n", " a ", None], blank_to_null) == [None, None, None, None, " a ", None]


@pytest.mark.parametrize("tail", ["é", "€", "\U0001F600"])
def test_cut_keeps_whole_characters(spark, tail):
    value = "a" * 255 + tail + "b"
    [cut] = _one(spark, [value], cut_to_bytes)
    assert cut == "a" * 255


def test_cut_exact_widths(spark):
    out = _one(spark, ["a" * 256, "a" * 257, "x€" * 100], cut_to_bytes)
    assert [len(o.encode()) for o in out] == [256, 256, 256]
    assert out[2] == ("x€" * 100).encode()[:256].decode()
    assert _one(spark, ["  ", "ok"], clean_text) == [None, "ok"]


def test_integer_text(spark):
    df = spark.createDataFrame([("39",), ("",), ("abc",), ("1.5",), ("1.527558e+12",), ("10.0",), ("99999999999",)], "v string")
    rows = df.select(
        numeric.integer_value(F.col("v"), "int").alias("x"),
        numeric.integer_problem(F.col("v"), "int").alias("bad"),
    ).collect()
    assert [(r["x"], r["bad"]) for r in rows][:4] == [(39, False), (None, False), (None, True), (None, True)]
    assert rows[5]["x"] == 10 and not rows[5]["bad"]
    assert rows[6]["bad"]
    big = df.select(numeric.integer_value(F.col("v"), "bigint")).collect()[4][0]
    assert big == 1527558000000


def test_decimal_rounding_half_away_from_zero(spark):
    out = _one(spark, ["2.5", "-2.5", "2.35e+02", "0.49"], numeric.decimal_value)
    assert [int(x) for x in out] == [3, -3, 235, 0]


def test_hour_bands(spark):
    df = spark.range(24).select(hour_band(F.col("id").cast("int")).alias("b"))
    counts = {r["b"]: r["count"] for r in df.groupBy("b").count().collect()}
    assert counts == {"2-8": 7, "9-12": 4, "13-18": 6, "19-22": 4, "23-24, 0-2": 3}


def test_checked_integer_reads_all_forms(spark):
    values = ["39", "007", "-5", "", " ", None, "10.0", "1.527558e+9", " 8 ", "2147483647", "000000000012"]
    got = _one(spark, values, lambda c: numeric.checked_integer(c, "int", "v"))
    assert got == [39, 7, -5, None, None, None, 10, 1527558000, 8, 2147483647, 12]


@pytest.mark.parametrize("value", ["abc", "1.5", "2147483648", "--1"])
def test_checked_integer_refuses_others(spark, value):
    with pytest.raises(Exception, match="bad numeric value in column v"):
        _one(spark, [value], lambda c: numeric.checked_integer(c, "int", "v"))


def test_a_task_reads_a_bounded_part_of_a_table(spark):
    settings = prepare(spark.newSession()).conf
    assert settings.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert settings.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "32m"
