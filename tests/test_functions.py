"""Exact half-up rounding, lane distances and calendar attributes."""

import zlib
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from otiflake.functions import avg2, lane_label, rate
from otiflake.operators.dims import build_dim_date, build_lane_network


def _half_up(a, b, places):
    q = Decimal(abs(a)) / Decimal(b)
    r = q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(r if a >= 0 else -r)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_rounding_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", rate("a", "b").alias("r4"), avg2("a", "b").alias("r2")).collect()
    for row in got:
        assert row.r4 == _half_up(row.a, row.b, 4)
        assert row.r2 == _half_up(row.a, row.b, 2)


def test_rounding_is_exact_for_large_sums(spark):
    # Just below a half: a division of doubles would round it up.
    count = 2_000_000_001
    total = (count * 20_000_001 - 1) // 20_000
    row = spark.createDataFrame([(total, count)], "a long, b long").select(rate("a", "b").alias("r")).first()
    assert row.r == _half_up(total, count, 4) == 1000.0


def test_rate_of_zero_denominator_is_null(spark):
    row = spark.createDataFrame([(3, 0), (201, 200)], "a long, b long").select(
        rate("a", "b").alias("r"), avg2("a", "b").alias("m")
    ).collect()
    assert row[0].r is None and row[0].m is None
    assert row[1].m == 1.01


def test_lane_distance_is_crc32_of_utf8(spark):
    # Made-up master rows for the test, with non-ASCII city names.
    wh = spark.createDataFrame(
        [("W1", "Warehouse One", "Östrava", "Südmark", "Brücklingen")],
        "warehouse_code string, warehouse_name string, country string, region string, city string",
    )
    cities = spark.createDataFrame(
        [("Brücklingen", "Südmark", "Östrava"), ("Søndervik", "Nordland", "Aldmark")],
        "city string, region string, country string",
    )
    rows = build_lane_network(wh, cities).collect()
    assert len(rows) == 1
    r = rows[0]
    expected = 80 + zlib.crc32(f"{r.origin_city}->{r.dest_city}".encode()) % 371
    assert float(r.distance_km) == expected
    assert r.dest_city == "Søndervik"


def test_lane_label_is_null_when_a_city_is_null(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "o string, d string")
    got = [r.l for r in df.select(lane_label("o", "d").alias("l")).collect()]
    assert got == ["A → B", None]


def test_calendar_attributes(spark):
    cal = {r.calendar_date.isoformat(): r for r in build_dim_date(spark, "2024-12-28", "2025-01-05").collect()}
    assert len(cal) == 9
    d = cal["2024-12-30"]
    assert (d.date_id, d.year, d.week_of_year, d.day_of_week, d.is_weekend) == (20241230, 2024, 1, 1, False)
    assert cal["2025-01-05"].day_of_week == 7 and cal["2025-01-05"].is_weekend
    assert cal["2025-01-01"].month_name == "January"
