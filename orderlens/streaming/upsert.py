"""Idempotent keyed upserts into bucketed Parquet tables that survive a crash.

Parquet files cannot be updated in place.  The target is therefore cut by a
hash bucket of its key; an upsert reads only the buckets that the new rows fall
into, resolves old and new rows per key, and writes just those buckets to a new
folder.  A small numbered manifest says where each bucket stands.  It is written
last, by one rename, so a merge that stops before leaves the old table whole and
can be run again.  Resolving is either "new replaces old" or "keep the latest by
an order", both of which give the same table when a batch is merged twice.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from orderlens.operators.relational import keep_latest
from orderlens.session import materialize

BUCKET = "__bucket"
SLOT = "__slot"
VERSION = "__version"
#: Bucket folders that this process has written and may delete once they are replaced.
_own_folders: set[str] = set()


def _files(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and a function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _manifest_numbers(spark: SparkSession, path: str) -> list[int]:
    fs, make = _files(spark, path)
    found = fs.globStatus(make(os.path.join(path, "_manifests", "[0-9]*"))) or []
    return sorted(int(status.getPath().getName()) for status in found)


def _read_manifest(spark: SparkSession, path: str, number: int) -> dict:
    """``schema`` of the rows, and ``buckets``: the folder below ``path`` of each bucket that has rows."""
    fs, make = _files(spark, path)
    stream = fs.open(make(os.path.join(path, "_manifests", str(number))))
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch_manifest(spark: SparkSession, path: str, number: int, manifest: dict) -> None:
    """Make ``manifest`` the current one; fails if another merge has taken its number."""
    fs, make = _files(spark, path)
    draft, final = (make(os.path.join(path, "_manifests", name)) for name in (f"_{uuid.uuid4().hex}", str(number)))
    out = fs.create(draft)
    out.write(bytearray(json.dumps(manifest).encode()))
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another merge has changed {path}")


def _read_buckets(spark: SparkSession, path: str, manifest: dict, buckets: Sequence[int] | None = None) -> DataFrame:
    schema = StructType.fromJson(manifest["schema"])
    folders = [os.path.join(path, f) for b, f in manifest["buckets"].items() if buckets is None or int(b) in buckets]
    if not folders:
        return spark.createDataFrame([], schema)
    placed = StructType([*schema.fields, StructField(VERSION, StringType()), StructField(BUCKET, IntegerType())])
    return spark.read.schema(placed).option("basePath", path).parquet(*folders).select(*[f"`{c}`" for c in schema.names])


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once ``merge_into`` has finished at least once at ``path``."""
    return bool(_manifest_numbers(spark, path))


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table written by ``merge_into``; to be read before the merge after next."""
    return _read_buckets(spark, path, _read_manifest(spark, path, _manifest_numbers(spark, path)[-1]))


def merge_into(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    buckets: int = 64,
    latest: str | None = None,
    tie_break: Sequence[Column] = (),
    nulls_latest: bool = True,
    delete_keys: DataFrame | None = None,
) -> None:
    """Upsert ``updates`` (any number of rows per key) into the table at ``path``.

    Without ``latest`` a key's row from ``updates`` replaces the stored one
    (``updates`` must then be unique on ``keys``).  With ``latest`` the row
    with the latest value of that column wins among stored and new rows, ties
    broken by ``tie_break``; a NULL counts as latest when ``nulls_latest``.
    Stored rows whose key is in ``delete_keys`` are removed first.  The first
    merge fixes the columns and the number of ``buckets``.  Folders that this
    process wrote are deleted two merges after they were replaced at the latest;
    those of earlier processes stay until someone clears them.
    """
    if delete_keys is not None and latest is not None:
        raise ValueError("deletes combine with replacing upserts only")
    spark = updates.sparkSession
    if latest is not None:
        updates = keep_latest(updates, keys, latest, tie_break, nulls_latest=nulls_latest)
    # The updates are read several times below, and may come from costly joins.
    updates = materialize(updates)
    numbers = _manifest_numbers(spark, path)
    manifest = _read_manifest(spark, path, numbers[-1]) if numbers else {"schema": updates.schema.jsonValue(), "buckets": {}, "count": buckets}
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(manifest["count"])).cast("int")

    changed = updates.select(*keys)
    if delete_keys is not None:
        changed = changed.union(delete_keys.select(*keys))
    touched = {r[0] for r in changed.select(bucket).distinct().collect()}
    stored = _read_buckets(spark, path, manifest, touched)
    if latest is None:
        stored = stored.join(changed, list(keys), "left_anti")
    combined = stored.unionByName(updates.select(*stored.columns))

    # Each bucket is spread over several write tasks by a second hash of the
    # key (independent of the bucket hash), so a large bucket is never written
    # by one task; the table then holds about ``spread`` files per bucket.
    spread = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // manifest["count"])
    slot = F.pmod(F.xxhash64(F.lit("file"), *[F.col(k) for k in keys]), F.lit(spread))
    version = f"{VERSION}={uuid.uuid4().hex}"
    placed = combined.withColumns({BUCKET: bucket, SLOT: slot}).repartition(BUCKET, SLOT)
    if latest is not None:  # all rows of a key have met, so this moves none of them again
        placed = keep_latest(placed, [BUCKET, SLOT, *keys], latest, tie_break, nulls_latest=nulls_latest)
    placed.drop(SLOT).write.partitionBy(BUCKET).parquet(os.path.join(path, version))

    fs, make = _files(spark, path)
    names = [status.getPath().getName() for status in fs.globStatus(make(os.path.join(path, version, f"{BUCKET}=*"))) or []]
    written = {name.partition("=")[2]: f"{version}/{name}" for name in names}
    kept = {b: folder for b, folder in manifest["buckets"].items() if int(b) not in touched}
    _switch_manifest(spark, path, numbers[-1] + 1 if numbers else 0, manifest | {"buckets": kept | written})
    _own_folders.update(os.path.join(path, folder) for folder in written.values())

    # Readers of the table as it was before this merge may still be at work, those of the table before that not.
    if len(numbers) > 1:
        before = _read_manifest(spark, path, numbers[-2])["buckets"].values()
        for folder in {os.path.join(path, f) for f in set(before) - set(manifest["buckets"].values())} & _own_folders:
            fs.delete(make(folder), True)
            _own_folders.discard(folder)
