import math

import pytest
from pyspark.sql import functions as F

from squadstats.functions.numbers import float_core, float_value, int_value, table_number

INT_CASES = [
    ("7", 7),
    ("+7", 7),
    ("07", 7),
    ("-0", 0),
    ("-2147483648", -2147483648),
    ("2147483647", 2147483647),
    ("2147483648", None),
    (" 7", None),
    ("7 ", None),
    ("7\n", None),
    ("1.5", None),
    ("2.0", None),
    ("1e2", None),
    ("", None),
    ("-", None),
    ("٣", None),
]

FLOAT_CASES = [
    ("7.24", 7.24),
    ("2.", 2.0),
    (".5", 0.5),
    ("1e3", 1000.0),
    ("1.5f", 1.5),
    ("2.5D", 2.5),
    ("0x1p3", 8.0),
    ("+Infinity", math.inf),
    ("-Infinity", -math.inf),
    (" 2.10\n", 2.1),
    ("\x01-0.00", -0.0),
    ("NaN", "nan"),
    ("nan", None),
    ("inf", None),
    ("NaNf", None),
    ("n/a", None),
    ("70%", None),
    ("-", None),
    ("", None),
    (".", None),
    ("1e", None),
]


def test_whole_number_texts(spark):
    df = spark.createDataFrame([(t,) for t, _ in INT_CASES], "t string")
    got = [r.v for r in df.select(int_value("t").alias("v")).collect()]
    assert got == [v for _, v in INT_CASES]


def test_decimal_texts(spark):
    df = spark.createDataFrame([(t,) for t, _ in FLOAT_CASES], "t string")
    got = [r.v for r in df.select(float_value("t").alias("v")).collect()]
    for (text, want), value in zip(FLOAT_CASES, got):
        if want is None:
            assert value is None, text
        elif want == "nan":
            assert math.isnan(value), text
        else:
            assert value == pytest.approx(want), text


def test_rates_widen_through_shortest_text(spark):
    df = spark.createDataFrame([("7.24",), ("2.100",), ("NaN",), ("-",)], "t string")
    got = [r.v for r in df.select(table_number(F.col("t"), "float").alias("v")).collect()]
    assert got[0] == 7.24
    assert got[1] == 2.1
    assert math.isnan(got[2])
    assert got[3] is None


def test_padding_of_a_rate_is_passed_over_without_a_copy_of_the_text(spark):
    padding = "".join(map(chr, range(0x21)))
    texts = [f"{before}{text}{after}" for text, _ in FLOAT_CASES for before in ("", padding, "\xa0") for after in ("", padding, "\x7f")]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    parsed = df.select("t", float_value("t").alias("v"), float_value(float_core("t")).alias("stripped"))
    assert parsed.filter("not (v <=> stripped)").isEmpty()
    assert parsed.filter("v is not null").count() == 4 * sum(v is not None for _, v in FLOAT_CASES)
    assert "trim" not in df.select(float_value("t"))._jdf.queryExecution().optimizedPlan().toString()
