"""Jobs over the shop extracts: receipts, customers and orders."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widewright.functions.dates import date_text_problem, in_year, iso_date
from widewright.functions.text import code, nfc, strip_ws
from widewright.operators.aggregates import sum_by
from widewright.operators.columns import rename, upper, with_year
from widewright.operators.filters import above
from widewright.operators.joins import left_join
from widewright.operators.layout import by_key_evenly
from widewright.operators.numbering import number_rows, running_sum
from widewright.operators.quality import between, not_null, observe_counts, observed_report, rule_counts, validate
from widewright.operators.upsert import insert_new_keys
from widewright.session import fresh_location, table_path
from widewright.sources.readers import read_csv
from widewright.sources.sinks import write_csv, write_parquet
from widewright.sources.tables import RECEIPTS, load_table

BETWEEN_RULE = "expect_column_values_to_be_between"
NOT_NULL_RULE = "expect_column_values_to_not_be_null"


def _receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "receipts")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "shop_orders")


def receipts_amount_renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts with ``amount`` renamed ``total_amount`` in place."""
    return rename(_receipts(spark, tables_dir), {"amount": "total_amount"})


def receipts_above_amount(spark: SparkSession, tables_dir: str, v: int = 50) -> DataFrame:
    """Receipts whose amount is strictly above ``v``."""
    return above(_receipts(spark, tables_dir), "amount", v)


def receipts_with_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts with the calendar year of their date as a last INT column."""
    return with_year(_receipts(spark, tables_dir), "year", "date")


def receipts_city_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts with the city upper-cased in place."""
    return upper(_receipts(spark, tables_dir), "city")


def receipts_total_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed amounts per exact city text (the orders job names it total_amount_per_country)."""
    return sum_by(_receipts(spark, tables_dir), ["city"], "amount", "total_amount_per_country")


def receipts_date_audit(
    spark: SparkSession, tables_dir: str, lo: str = "2021-01-01", hi: str = "2021-03-09", mostly=1
) -> DataFrame:
    """Receipt dates checked against an inclusive window: one report row."""
    return validate(_receipts(spark, tables_dir), [between("date", lo, hi, mostly, BETWEEN_RULE)])


def _unique_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A repeated id repeats the whole row, so one row per id is the receipt.
    return _receipts(spark, tables_dir).dropDuplicates(["id"])


def _city_key(raw_city_totals: DataFrame) -> DataFrame:
    """Replace ``city`` by its key (NFC, trimmed, upper-case) on already aggregated rows."""
    return raw_city_totals.withColumn("city", F.upper(strip_ws(nfc("city"))))


def city_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked each month by their receipt totals; ties share a rank.

    Amounts are first summed per (month, stored city spelling), so the Python
    normalization runs once per spelling and month, not once per receipt.
    """
    r = _unique_receipts(spark, tables_dir).where(F.col("city").isNotNull() & F.col("date").isNotNull())
    by_spelling = r.groupBy(F.trunc("date", "month").alias("month"), "city").agg(F.sum("amount").alias("s"))
    monthly = _city_key(by_spelling).groupBy("month", "city").agg(
        F.coalesce(F.sum("s"), F.lit(0)).alias("total_amount")
    )
    w = Window.partitionBy("month").orderBy(F.col("total_amount").desc())
    return monthly.withColumn("city_rank", F.rank().over(w).cast("int"))


def receipts_rollup_year_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt counts and totals per (year, city), per year, and overall."""
    r = _unique_receipts(spark, tables_dir).withColumn("year", F.year("date"))
    rolled = r.rollup("year", "city").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.sum("amount").alias("total_amount"),
        F.grouping_id().alias("__g"),
    )
    level = F.when(F.col("__g") == 0, "year_city").when(F.col("__g") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "year", "city", "n_receipts", "total_amount")


PIVOT_YEARS = (2019, 2020, 2021, 2022, 2023)


def receipts_pivot_city_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per normalized city, one total column per year 2019..2023 (NULL without amounts)."""
    r = _unique_receipts(spark, tables_dir).where(F.col("city").isNotNull() & F.col("date").isNotNull())
    r = r.where((F.col("date") >= F.lit(dt.date(PIVOT_YEARS[0], 1, 1))) & (F.col("date") < F.lit(dt.date(PIVOT_YEARS[-1] + 1, 1, 1))))
    by_spelling = r.groupBy("city", F.year("date").alias("year")).agg(F.sum("amount").alias("s"))
    keyed = _city_key(by_spelling)
    return keyed.groupBy("city").agg(
        *[F.sum(F.when(F.col("year") == y, F.col("s"))).alias(f"y{y}") for y in PIVOT_YEARS]
    )


def keyed_city_export(spark: SparkSession, tables_dir: str, n: int = 2, output: str | None = None) -> DataFrame:
    """Write receipts as CSV in ``n`` part files, each city in one file; rows and files per city.

    Cities are dealt to the files by size, so that the files are about equally
    large.  The report is read back from the files, with the name of the file
    holding each row.  A city holding more than a file's share of the rows makes
    its file that much larger: keeping a city in one file is the point of the
    export.
    """
    output = output or fresh_location(spark, "keyed_city_export")
    write_csv(by_key_evenly(_receipts(spark, tables_dir), n, ["city"]), output, "overwrite", lossless=True,
              inputs=[table_path(tables_dir, "receipts")])
    back = read_csv(spark, output, RECEIPTS, lossless=True).select("*", F.col("_metadata.file_path").alias("file"))
    return back.groupBy("city").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("file").alias("n_files"))


SINK_MODE_STEPS = ((2019, "error"), (2020, "overwrite"), (2021, "append"), (2022, "ignore"), (2023, "error"))


def parquet_sink_modes(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write yearly receipt slices to one location with each save mode in turn; return what it holds.

    The last step writes with mode ``error`` to an existing location, which
    fails and leaves it untouched; that failure is expected and absorbed.
    """
    output = output or fresh_location(spark, "parquet_sink_modes")
    receipts = _receipts(spark, tables_dir)
    for year, mode in SINK_MODE_STEPS:
        try:
            write_parquet(receipts.where(in_year("date", year)), output, mode,
                          inputs=[table_path(tables_dir, "receipts")])
        except AnalysisException as e:
            if mode != "error" or "PATH_ALREADY_EXISTS" not in str(e) and "already exists" not in str(e):
                raise
    return spark.read.schema(RECEIPTS).parquet(output)


def load_receipts(batch: DataFrame, table: str) -> None:
    """Merge a batch of receipts into the stored table at ``table`` by id."""
    insert_new_keys(batch, table, ["id"])


def receipts_idempotent_load(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load receipts into a table keyed by id, then load them again; the second load adds nothing."""
    table = table or fresh_location(spark, "receipts_by_id")
    receipts = _receipts(spark, tables_dir)
    load_receipts(receipts, table)
    load_receipts(receipts, table)
    return spark.read.schema(RECEIPTS).parquet(table)


def order_date_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop orders with the order date text turned into a DATE in place (NULL when unreadable)."""
    return _orders(spark, tables_dir).withColumn("order_date", iso_date("order_date"))


def order_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and country of each order's customer, by a left join on customer_id."""
    joined = left_join(_orders(spark, tables_dir), load_table(spark, tables_dir, "shop_customers"), ["customer_id"])
    return joined.select("customer_name", "customer_country")


AMOUNT_RULES = [not_null("total_amount", 1, NOT_NULL_RULE)]
ORDER_DATE_RULES = [between("order_date", "2021-01-01", "2021-12-31", 1, BETWEEN_RULE)]


def write_repeat_customers(orders: DataFrame, t: int, output: str, inputs: list[str]) -> DataFrame:
    """Write the customers with more than ``t`` orders as CSV; returns the order dates' check, counted by the same pass.

    The check's counts are summed per customer next to the number of orders.
    """
    dated = orders.withColumn("order_date", iso_date("order_date"))
    per_customer = dated.groupBy("customer_id").agg(*rule_counts(dated, ORDER_DATE_RULES))
    checked, observation = observe_counts(per_customer, ORDER_DATE_RULES)
    repeat = checked.where(F.col("__n") > F.lit(t)).select("customer_id", F.col("__n").alias("total_orders"))
    write_csv(repeat, output, "overwrite", inputs=inputs)
    return observed_report(orders.sparkSession, observation, ORDER_DATE_RULES)


def orders_report(spark: SparkSession, tables_dir: str, t: int = 1, output: str | None = None) -> DataFrame:
    """Repeat customers written as CSV (header customer_id,total_orders), with the job's checks.

    One pass over the orders writes the report and checks their dates.  The
    checks (order dates in 2021, receipt amounts not NULL) are written next to
    the CSV as Parquet (``checks``); a failing check is reported there and never
    stops the job.  Returns the repeat customers read back from the CSV files.
    """
    output = output or fresh_location(spark, "orders_report")
    inputs = [table_path(tables_dir, "shop_orders"), table_path(tables_dir, "receipts")]
    dates = write_repeat_customers(_orders(spark, tables_dir), t, f"{output}/repeat_customers", inputs)
    amounts = validate(rename(_receipts(spark, tables_dir), {"amount": "total_amount"}), AMOUNT_RULES)
    write_parquet(amounts.unionByName(dates), f"{output}/checks", "overwrite", inputs=inputs)
    return read_csv(spark, f"{output}/repeat_customers", "customer_id BIGINT, total_orders BIGINT")


def receipts_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All receipts numbered without gaps by date (unknown ones last) and id, with the running balance of their amounts."""
    ordered = number_rows(_unique_receipts(spark, tables_dir), [F.asc_nulls_last("date"), "id"], "entry_no")
    return running_sum(ordered, "entry_no", "amount", "balance").select("entry_no", "id", "date", "amount", "city", "balance")


def order_date_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write orders with a readable date (as DATE) to ``clean`` and the others, with a reason, to ``quarantine``."""
    output = output or fresh_location(spark, "order_date_quarantine")
    orders = _orders(spark, tables_dir).withColumn("reason", date_text_problem("order_date"))
    inputs = [table_path(tables_dir, "shop_orders")]
    clean = orders.where(F.col("reason").isNull()).select(
        "order_id", "customer_id", iso_date("order_date").alias("order_date")
    )
    write_parquet(clean, f"{output}/clean", "overwrite", inputs=inputs)
    write_parquet(orders.where(F.col("reason").isNotNull()), f"{output}/quarantine", "overwrite", inputs=inputs)
    return spark.read.parquet(f"{output}/quarantine")


def customer_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between each order and its customer's previous order (by date, then order id).

    Only the first order of a customer's day can have a non-zero gap, and that
    gap is the distance to the customer's previous active day.  So the window
    runs over one row per (customer, day), which the calendar bounds, instead
    of sorting all orders of a customer in one task.
    """
    orders = (
        _orders(spark, tables_dir)
        .withColumn("order_date", iso_date("order_date"))
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .dropDuplicates(["order_id"])
    )
    days = orders.groupBy("customer_id", "order_date").agg(F.min("order_id").alias("first_id"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    days = days.withColumn("day_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    joined = orders.join(days, ["customer_id", "order_date"])
    gap = F.when(F.col("order_id") == F.col("first_id"), F.col("day_gap")).otherwise(F.lit(0))
    return joined.select("order_id", "customer_id", "order_date", gap.cast("int").alias("gap_days"))


def orders_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and first-time customers per customer country and month.

    Orders without a readable date don't count.  Orders are reduced to one row
    per customer and month before the country is joined, so a customer with very
    many orders is a few rows; NULL is the country of unknown customers.
    """
    orders = _orders(spark, tables_dir).dropDuplicates(["order_id"]).withColumn("day", iso_date("order_date"))
    monthly = (
        orders.where(F.col("day").isNotNull())
        .groupBy("customer_id", F.trunc("day", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    countries = load_table(spark, tables_dir, "shop_customers").select("customer_id", code("customer_country").alias("country"))
    known = F.col("customer_id").isNotNull()
    return monthly.join(countries, "customer_id", "left").groupBy("country", "month").agg(
        F.sum("n").alias("n_orders"),
        F.count("customer_id").alias("n_customers"),
        F.count_if(known & (F.col("month") == F.col("first_month"))).alias("n_new_customers"),
    )


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose id no order carries."""
    customers = load_table(spark, tables_dir, "shop_customers")
    return customers.join(_orders(spark, tables_dir).select("customer_id"), ["customer_id"], "left_anti")


RECEIPTS_AMOUNT_RENAMED_SQL = "SELECT id, date, amount AS total_amount, city FROM receipts"
RECEIPTS_ABOVE_AMOUNT_SQL = "SELECT * FROM receipts WHERE amount > 50"
RECEIPTS_WITH_YEAR_SQL = "SELECT *, year(date)::INTEGER AS year FROM receipts"
RECEIPTS_TOTAL_BY_CITY_SQL = """
SELECT city, sum(amount)::BIGINT AS total_amount_per_country FROM receipts GROUP BY city
"""
RECEIPTS_DATE_AUDIT_SQL = """
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE date IS NULL) AS m,
                  count(*) FILTER (WHERE date < DATE '2021-01-01' OR date > DATE '2021-03-09') AS u
           FROM receipts)
SELECT 'expect_column_values_to_be_between' AS rule, 'date' AS column_name, n::BIGINT AS element_count,
       m::BIGINT AS missing_count, u::BIGINT AS unexpected_count,
       CASE WHEN n - m > 0 THEN 100.0 * u / (n - m) END::DOUBLE AS unexpected_percent, u = 0 AS success
FROM t
"""
CITY_MONTHLY_RANK_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipts WHERE city IS NOT NULL AND date IS NOT NULL),
m AS (SELECT date_trunc('month', date)::DATE AS month, upper(trim(nfc_normalize(city))) AS city,
             coalesce(sum(amount), 0)::BIGINT AS total_amount
      FROM r GROUP BY 1, 2)
SELECT month, city, total_amount,
       rank() OVER (PARTITION BY month ORDER BY total_amount DESC)::INTEGER AS city_rank
FROM m
"""
RECEIPTS_ROLLUP_YEAR_CITY_SQL = """
WITH r AS (SELECT DISTINCT id, year(date)::INTEGER AS year, city, amount FROM receipts)
SELECT CASE grouping(year, city) WHEN 0 THEN 'year_city' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, city, count(*)::BIGINT AS n_receipts, sum(amount)::BIGINT AS total_amount
FROM r GROUP BY ROLLUP (year, city)
"""
RECEIPTS_PIVOT_CITY_YEAR_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipts
           WHERE city IS NOT NULL AND date >= DATE '2019-01-01' AND date < DATE '2024-01-01')
SELECT upper(trim(nfc_normalize(city))) AS city,
       sum(amount) FILTER (WHERE year(date) = 2019)::BIGINT AS y2019,
       sum(amount) FILTER (WHERE year(date) = 2020)::BIGINT AS y2020,
       sum(amount) FILTER (WHERE year(date) = 2021)::BIGINT AS y2021,
       sum(amount) FILTER (WHERE year(date) = 2022)::BIGINT AS y2022,
       sum(amount) FILTER (WHERE year(date) = 2023)::BIGINT AS y2023
FROM r GROUP BY 1
"""
KEYED_CITY_EXPORT_SQL = "SELECT city, count(*)::BIGINT AS n_rows, 1::BIGINT AS n_files FROM receipts GROUP BY city"
PARQUET_SINK_MODES_SQL = """
SELECT * FROM receipts WHERE date >= DATE '2020-01-01' AND date < DATE '2022-01-01'
"""
RECEIPTS_IDEMPOTENT_LOAD_SQL = "SELECT DISTINCT * FROM receipts"
_ISO_DATE = """CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(trim(order_date), '%Y-%m-%d')::DATE END"""
ORDER_DATE_CAST_SQL = f"SELECT order_id, customer_id, {_ISO_DATE} AS order_date FROM shop_orders"
ORDER_CUSTOMER_NAMES_SQL = """
SELECT c.customer_name, c.customer_country
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
"""
ORDERS_REPORT_SQL = """
SELECT customer_id, count(*)::BIGINT AS total_orders FROM shop_orders GROUP BY customer_id HAVING count(*) > 1
"""
ORDER_DATE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT order_id, customer_id, order_date,
         CASE WHEN order_date IS NULL THEN 'missing'
              WHEN trim(order_date) = '' THEN 'empty'
              WHEN lower(trim(order_date)) = 'null' THEN 'null_text'
              WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(trim(order_date), '%Y-%m-%d') IS NULL THEN 'impossible_date'
              WHEN NOT regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_format'
         END AS reason
  FROM shop_orders) WHERE reason IS NOT NULL
"""
CUSTOMER_ORDER_GAPS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_id, {_ISO_DATE} AS order_date FROM shop_orders)
SELECT order_id, customer_id, order_date,
       (order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id))::INTEGER
         AS gap_days
FROM o WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
"""
CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT * FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""
CITY_TOTALS_SQL = "SELECT city, sum(amount)::BIGINT AS total_amount FROM receipts GROUP BY city"

RECEIPTS_JOURNAL_SQL = """
SELECT row_number() OVER w AS entry_no, id, date, amount, city, coalesce(sum(amount) OVER w, 0)::BIGINT AS balance
FROM (SELECT DISTINCT * FROM receipts) WINDOW w AS (ORDER BY date NULLS LAST, id)
"""

ORDERS_BY_COUNTRY_MONTH_SQL = f"""
WITH o AS (SELECT * FROM (SELECT DISTINCT order_id, customer_id, {_ISO_DATE} AS day FROM shop_orders) WHERE day IS NOT NULL),
f AS (SELECT customer_id, date_trunc('month', min(day)) AS first_month FROM o GROUP BY customer_id)
SELECT upper(trim(customer_country)) AS country, date_trunc('month', day)::DATE AS month, count(*) AS n_orders,
       count(DISTINCT o.customer_id) AS n_customers,
       count(DISTINCT o.customer_id) FILTER (WHERE date_trunc('month', day) = first_month) AS n_new_customers
FROM o LEFT JOIN f ON f.customer_id = o.customer_id LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
GROUP BY 1, 2
"""
