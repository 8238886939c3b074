"""Column, filter and aggregate operators on the small sales, orders and people tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual
from widewright.operators import aggregates, columns
from widewright.operators.layout import by_key, cached


@pytest.fixture
def sales(spark):
    rows = [
        (1, dt.date(2021, 1, 1), 100, "Paris"),
        (2, dt.date(2021, 2, 15), 50, "London"),
        (3, dt.date(2021, 3, 10), 200, "New York"),
        (4, dt.date(2021, 4, 5), 30, "Paris"),
    ]
    return spark.createDataFrame(rows, "id INT, date DATE, amount INT, city STRING")


@pytest.fixture
def orders(spark):
    rows = [(101, 1001, dt.date(2021, 1, 1)), (102, 1002, dt.date(2021, 2, 15)),
            (103, 1001, dt.date(2021, 3, 10)), (104, 1003, dt.date(2021, 4, 5))]
    return spark.createDataFrame(rows, "order_id INT, customer_id INT, order_date DATE")


@pytest.fixture
def customers(spark):
    rows = [(1001, "Alice", "USA"), (1002, "Bob", "UK"), (1003, "Charlie", "France")]
    return spark.createDataFrame(rows, "customer_id INT, customer_name STRING, customer_country STRING")


def test_cast_keeps_name_and_position(sales):
    out = columns.cast(sales, {"date": "date"})
    assert out.columns == sales.columns
    assert out.schema["date"].dataType.simpleString() == "date"
    assertDataFrameEqual(out, sales)


def test_lenient_cast_turns_bad_text_into_null(spark):
    df = spark.createDataFrame([("1",), ("x",), (None,)], "v STRING")
    assert [r.v for r in columns.cast(df, {"v": "int"}, lenient=True).collect()] == [1, None, None]


def test_drop_by_name_and_column(sales):
    assert columns.drop(sales, ["amount", "absent"]).columns == ["id", "date", "city"]
    assert columns.drop(sales, [sales.city]).columns == ["id", "date", "amount"]


def test_rename_keeps_position(sales):
    out = columns.rename(sales, {"amount": "total_amount", "absent": "ignored"})
    assert out.columns == ["id", "date", "total_amount", "city"]


def test_add_year_is_last_int_column(sales):
    out = columns.with_year(sales, "year", "date")
    assert out.columns[-1] == "year"
    assert out.schema["year"].dataType.simpleString() == "int"
    assert {r.year for r in out.collect()} == {2021}


def test_upper_in_place(spark, sales):
    out = columns.upper(sales, "city")
    assert out.columns == sales.columns
    assert [r.city for r in out.orderBy("id").collect()] == ["PARIS", "LONDON", "NEW YORK", "PARIS"]
    # Made-up city spellings: full Unicode upper-case mapping, same in every locale.
    odd = spark.createDataFrame([("straße",), ("istanbul",), ("ıi",), ("  x  ",), (None,)], "city STRING")
    assert [r.city for r in columns.upper(odd, "city").collect()] == ["STRASSE", "ISTANBUL", "II", "  X  ", None]


def test_sum_by_city_is_nullable_bigint(sales):
    out = aggregates.sum_by(sales, ["city"], "amount", "total_amount_per_country")
    assert out.schema["total_amount_per_country"].dataType.simpleString() == "bigint"
    assert out.schema["total_amount_per_country"].nullable
    assert {(r.city, r.total_amount_per_country) for r in out.collect()} == {("Paris", 130), ("London", 50), ("New York", 200)}


def test_count_above_is_strict_and_non_null(orders):
    out = aggregates.count_above(orders, ["customer_id"], "total_orders", 1)
    assert [tuple(r) for r in out.collect()] == [(1001, 2)]
    assert not out.schema["total_orders"].nullable
    assert aggregates.count_above(orders, ["customer_id"], "total_orders", 2).count() == 0


def test_row_count_and_first_n(sales):
    assert aggregates.row_count(sales).collect()[0][0] == 4
    assert [r.id for r in aggregates.first_n(sales, 2, [F.col("amount").desc()]).collect()] == [3, 1]
    assert aggregates.first_n(sales, 0, ["id"]).count() == 0
    with pytest.raises(ValueError):
        aggregates.first_n(sales, -1, ["id"])


def test_repartition_by_key_matches_known_placement(spark):
    people = spark.createDataFrame(
        [(1, "Alice", "New York"), (2, "Bob", "San Francisco"), (3, "Charlie", "Los Angeles"),
         (4, "David", "New York"), (5, "Eva", "San Francisco")],
        ["id", "name", "city"],
    )
    placed = by_key(people, 2, ["city"]).select("id", F.spark_partition_id().alias("p"))
    got = {r.id: r.p for r in placed.collect()}
    assert {i for i, p in got.items() if p == 0} == {2, 5}
    assert {i for i, p in got.items() if p == 1} == {1, 3, 4}


def test_cached_releases_on_exit(sales):
    with cached(sales) as df:
        assert df.is_cached
        assert df.count() == 4
    assert not sales.is_cached
