"""Column types found from the values of a CSV extract."""

from __future__ import annotations

from orderlens.operators.relational import group_max, sort_rows
from orderlens.sources.csv import infer_column_types, read_csv_inferred, write_csv_extract


def test_types_fit_all_values(spark):
    # Made-up columns, each with one odd value among plain ones.
    columns = {
        "whole": (["0", "-7", "9223372036854775807", None], "bigint"),
        "beyond": (["1", "9223372036854775808"], "double"),
        "point": (["5.0", "-0.25", "3"], "double"),
        "zeros": (["10", "01037"], "string"), "blank": ([" 1"], "string"), "power": (["1.0E7"], "string"),
        "open": (["1."], "string"), "state": (["NA"], "string"), "empty": (["1", ""], "string"), "none": ([None], "string"),
        "line": (["1\n"], "string"), "other digits": (["٣"], "string"),
    }
    rows = [tuple(values[i % len(values)] for values, _ in columns.values()) for i in range(12)]
    table = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
    assert infer_column_types(table) == {c: kind for c, (_, kind) in columns.items()}


def test_inferred_load_keeps_every_value(spark, tmp_path):
    rows = [("01037", 1, 'a "b"\r\nc', 0.5), ("", None, " d ", None), (None, 3, "NA", 2.0)]
    write_csv_extract(spark.createDataFrame(rows, "a string, b long, c string, d double"), str(tmp_path / "t"))
    loaded = read_csv_inferred(spark, str(tmp_path / "t"))
    assert [kind for _, kind in loaded.dtypes] == ["string", "bigint", "string", "double"]
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(rows, key=str)


def test_group_max_and_order_with_nulls(spark):
    table = spark.createDataFrame([("a", 1), ("a", 3), ("b", None), (None, 9), (None, 2)], "k string, v int")
    found = sorted(map(tuple, group_max(table, "k", "v", "m").collect()), key=str)
    assert found == sorted([("a", 1, 3), ("a", 3, 3), ("b", None, None), (None, 9, None), (None, 2, None)], key=str)
    assert [r.v for r in sort_rows(table, ["v"]).collect()] == [1, 2, 3, 9, None]
    assert [r.v for r in sort_rows(table, ["v"], ascending=False).collect()] == [9, 3, 2, 1, None]
