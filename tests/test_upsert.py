"""Keyed upserts: replace, keep-latest, deletes, and merging a batch twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.session import job_folder
from orderlens.streaming import upsert
from orderlens.streaming.upsert import merge_into, read_keyed_table, table_exists

SCHEMA = "id string, ts string, v int"


def rows(df):
    return sorted(tuple(r) for r in df.select("id", "ts", "v").collect())


def test_replace_then_delete(spark):
    path = job_folder(spark, "upsert-replace")
    assert not table_exists(spark, path)
    first = spark.createDataFrame([("a", "t1", 1), ("b", "t1", 2), ("c", None, 3)], SCHEMA)
    merge_into(first, path, ["id"], buckets=4)
    assert table_exists(spark, path)
    second = spark.createDataFrame([("b", "t2", 20), ("d", "t2", 4)], SCHEMA)
    merge_into(second, path, ["id"], buckets=4)
    merge_into(second, path, ["id"], buckets=4)  # merging the same batch again changes nothing
    assert rows(read_keyed_table(spark, path)) == [("a", "t1", 1), ("b", "t2", 20), ("c", None, 3), ("d", "t2", 4)]
    gone = spark.createDataFrame([("a",), ("zz",)], "id string")
    merge_into(spark.createDataFrame([], SCHEMA), path, ["id"], buckets=4, delete_keys=gone)
    assert rows(read_keyed_table(spark, path)) == [("b", "t2", 20), ("c", None, 3), ("d", "t2", 4)]


def test_keep_latest_with_repeated_keys(spark):
    path = job_folder(spark, "upsert-latest")
    batch = spark.createDataFrame(
        [("a", "2020-01-01", 1), ("a", "2020-03-01", 2), ("a", "2020-02-01", 3), ("b", "2020-01-01", 5)], SCHEMA
    )
    merge_into(batch, path, ["id"], buckets=2, latest="ts", tie_break=[F.col("v")])
    older = spark.createDataFrame([("a", "2019-12-31", 9), ("b", None, 7), ("b", "2020-01-01", 4)], SCHEMA)
    merge_into(older, path, ["id"], buckets=2, latest="ts", tie_break=[F.col("v")])
    merge_into(older, path, ["id"], buckets=2, latest="ts", tie_break=[F.col("v")])
    # A missing time counts as the latest; equal times fall back to the smaller v.
    assert rows(read_keyed_table(spark, path)) == [("a", "2020-03-01", 2), ("b", None, 7)]


def test_many_buckets_match_a_plain_dedup(spark):
    path = job_folder(spark, "upsert-wide")
    batch = spark.range(0, 2000).select(
        (F.col("id") % 700).cast("string").alias("id"),
        F.format_string("t%05d", F.col("id")).alias("ts"),
        F.col("id").cast("int").alias("v"),
    )
    merge_into(batch, path, ["id"], buckets=3, latest="ts")
    got = rows(read_keyed_table(spark, path))
    want = sorted(
        tuple(r)
        for r in batch.groupBy("id").agg(F.max("ts").alias("ts"), F.max("v").alias("v")).collect()
    )
    assert got == want


def test_a_merge_that_stops_midway_leaves_the_old_table(spark, monkeypatch):
    path = job_folder(spark, "upsert-crash")
    merge_into(spark.createDataFrame([(k, "t1", 1) for k in "abcdef"], SCHEMA), path, ["id"], buckets=3)
    before = rows(read_keyed_table(spark, path))
    update = spark.createDataFrame([("a", "t2", 2), ("g", "t2", 2)], SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(upsert, "_switch_manifest", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_into(update, path, ["id"])
    assert rows(read_keyed_table(spark, path)) == before
    merge_into(update, path, ["id"])
    assert rows(read_keyed_table(spark, path)) == sorted([r for r in before if r[0] != "a"] + [("a", "t2", 2), ("g", "t2", 2)])


def test_replaced_buckets_are_deleted_and_the_last_table_stays_readable(spark):
    path = job_folder(spark, "upsert-versions")
    tables = []
    for v in range(5):
        merge_into(spark.createDataFrame([("a", "t", v)], SCHEMA), path, ["id"], buckets=1)
        tables.append(read_keyed_table(spark, path))
    assert rows(tables[-1]) == [("a", "t", 4)] and rows(tables[-2]) == [("a", "t", 3)]
    with pytest.raises(Exception, match="(?i)not exist|FileNotFound"):
        rows(tables[0])
    merge_into(spark.createDataFrame([], SCHEMA), path, ["id"], delete_keys=spark.createDataFrame([("a",)], "id string"))
    assert rows(read_keyed_table(spark, path)) == []
