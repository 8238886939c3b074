"""File audit of a small sales extract."""

from __future__ import annotations

from widewright.plans.audit import audit_file, audit_files


def write_sales(folder: str) -> str:
    path = folder + "/sales.csv"
    with open(path, "w") as f:
        f.write("id,date,amount,city\n1,2021-01-01,100,Paris\n2,2021-02-15,50,London\n"
                "3,2021-03-10,200,New York\n4,2021-04-05,30,Paris\n")
    return path


def test_audit_inferred_file_fails_on_two_rows(spark, scratch):
    row = audit_file(spark, write_sales(scratch), "date", "2021-01-01", "2021-03-09").collect()[0]
    assert (row.rule, row.column_name) == ("expect_column_values_to_be_between", "date")
    assert (row.element_count, row.missing_count, row.unexpected_count, row.unexpected_percent, row.success) == (
        4, 0, 2, 50.0, False)


def test_audit_declared_file_passes_a_wide_window(spark, scratch):
    schema = "id INT, date DATE, amount INT, city STRING"
    row = audit_file(spark, write_sales(scratch), "date", "2021-01-01", "2021-12-31", schema=schema).collect()[0]
    assert row.success and row.unexpected_count == 0


def test_files_audit_infers_types_from_all_values(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write('i,big,day,text,spaced,none\n+1,3000000000,2021-02-28,"a,""b""\nc", 1,\n,-2,,null,2,""\n')
    with open(f"{scratch}/b.csv", "w") as f:
        f.write("day,bad\n2021-01-01,2021-02-30\n")
    files = {"a": f"{scratch}/a.csv", "b": f"{scratch}/b.csv"}
    got = audit_files(spark, files, f"{scratch}/check", dated="b", column="day", lo="2021-02-01", hi="2021-03-01").collect()
    assert [tuple(r) for r in got] == [
        ("a", "i", "INT", 2, 1), ("a", "big", "BIGINT", 2, 0), ("a", "day", "DATE", 2, 1), ("a", "text", "STRING", 2, 0),
        ("a", "spaced", "STRING", 2, 0), ("a", "none", "STRING", 2, 2), ("b", "day", "DATE", 1, 0), ("b", "bad", "STRING", 1, 0),
    ]
    check = spark.read.parquet(f"{scratch}/check").first()
    assert (check.unexpected_count, check.success) == (1, False)
