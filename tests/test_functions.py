"""Column expressions and salted aggregation on odd inputs."""

import decimal
import re

from pyspark.sql import functions as F

from strata.functions.cleaning import decode, is_live, line_amount, tax_rate, tenant_text
from strata.operators.skew import salted_group_aggregate

TAX_TEXTS = ["13%", "0.13", " 13 % ", "13", "免税", None, "%", "", "abc", "13%%", "1", "1.5", "0", "-5%", " 6 ", "9 %"]


def _rate(text):
    if text is None:
        return None
    t = re.sub(r"\s+", "", text.strip(" "))
    if t == "免税":
        return decimal.Decimal(0)
    pct = t.endswith("%")
    body = t[:-1] if pct else t
    try:
        x = decimal.Decimal(body)
    except decimal.InvalidOperation:
        return None
    return x / 100 if pct or x > 1 else x


def test_tax_rate_reading(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TAX_TEXTS)], "i int, t string")
    got = {r.i: r.rate for r in df.select("i", tax_rate("t").alias("rate")).collect()}
    for i, text in enumerate(TAX_TEXTS):
        want = _rate(text)
        assert (got[i] is None) == (want is None), text
        if want is not None:
            assert abs(got[i] - want) < decimal.Decimal("1e-10"), text


def test_line_amount_live_flag_tenant_and_decode(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("2.005"), 3, 0, None, 7, "DONE"), (None, 3, None, 5, None, None),
         (decimal.Decimal("-1.115"), 1, 1, None, None, "paid")],
        "p decimal(18,4), q long, d tinyint, a long, b long, s string",
    )
    rows = df.select(
        line_amount("p", "q").alias("amt"), is_live("d").alias("live"), tenant_text("a", "b").alias("t"),
        decode("s", {"DONE": "已完成"}, "未知").alias("label"),
    ).collect()
    assert [r.amt for r in rows] == [decimal.Decimal("6.02"), decimal.Decimal("0.00"), decimal.Decimal("-1.12")]
    assert [r.live for r in rows] == [True, False, False]
    assert [r.t for r in rows] == ["7", "5", None]
    assert [r.label for r in rows] == ["已完成", "未知", "未知"]


def test_salted_aggregate_equals_plain_with_hot_and_null_keys(spark):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 4, F.lit(1)).when(F.col("id") % 10 == 4, F.lit(None)).otherwise(F.col("id") % 50)
        .alias("k"),
        (F.col("id") % 777).alias("o"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.col("id").cast("decimal(18,4)")).alias("a"),
    )
    salted = salted_group_aggregate(
        df, ["k"], "o",
        first=[F.count(F.lit(1)).alias("n"), F.count_distinct("o").alias("d"), F.sum("a").alias("s")],
        second=[F.sum("n").alias("n"), F.sum("d").alias("d"), F.sum("s").alias("s")],
        salts=16,
    )
    plain = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("o").alias("d"), F.sum("a").alias("s"))
    assert sorted(map(tuple, salted.collect()), key=lambda t: (t[0] is None, t[0] or 0)) == sorted(
        map(tuple, plain.select("k", "n", "d", "s").collect()), key=lambda t: (t[0] is None, t[0] or 0))
