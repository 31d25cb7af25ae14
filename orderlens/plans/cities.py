"""Repair city names against the location table.

Names are compared as they read without accents, case and spare blanks.  A
name that the location table does not have for its zip-code prefix is taken as
a typing error if a name two edits away or nearer is known there.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.skew import frequent_keys, lookup_join
from orderlens.sources.tables import read_table

#: Characters to insert, delete or replace at most.
MOST_EDITS = 2


def fold(name: str) -> str:
    """``name`` decomposed without combining marks, in lower case, trimmed, and with single blanks."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return " ".join(plain.lower().split())


def with_folded(names: DataFrame, column: str) -> DataFrame:
    """The distinct rows of ``names`` with ``folded`` text of ``column`` (null stays null)."""

    @F.pandas_udf("string")
    def folded(values: pd.Series) -> pd.Series:
        return values.map(lambda name: None if name is None else fold(name))

    return names.distinct().withColumn("folded", folded(column))


def repair_names(places: DataFrame, locations: DataFrame) -> DataFrame:
    """Each distinct ``place`` (a struct of ``zip`` and ``city``) with its repaired ``city`` and the ``result``.

    ``locations`` has ``zip`` and ``city``.  ``result`` is ``known`` if the
    place is there, ``corrected`` if the nearest name there is close enough (ties
    to the smaller text), else ``unknown``.  A null name stays null and unknown.
    """
    known = with_folded(locations.dropna(), "city").select("zip", F.col("folded").alias("candidate")).distinct()
    named = with_folded(places.select("place.zip", "place.city"), "city")
    compared = named.join(known, "zip", "left").withColumn("edits", F.levenshtein("folded", "candidate", MOST_EDITS))
    near = F.when(F.col("edits") >= 0, F.struct("edits", "candidate"))
    nearest = compared.groupBy("zip", "city", "folded").agg(F.min(near).alias("nearest"))
    result = F.when(F.col("nearest").isNull(), "unknown").when(F.col("nearest.edits") == 0, "known").otherwise("corrected")
    return nearest.select(
        F.struct("zip", "city").alias("place"), F.coalesce("nearest.candidate", "folded").alias("repaired"), result.alias("result")
    )


def repair_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's and seller's city as the location table spells it, without accents and in lower case.

    Only distinct pairs of prefix and name are compared; rows look theirs up.
    """
    geolocation = read_table(spark, data_dir, "geolocation")
    locations = geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_city").alias("city"))

    def rows(table: str, kind: str) -> DataFrame:
        place = F.struct(F.col(f"{kind}_zip_code_prefix").alias("zip"), F.col(f"{kind}_city").alias("city"))
        return read_table(spark, data_dir, table).select(F.lit(table).alias("source_table"), F.col(f"{kind}_id").alias("id"), place.alias("place"))

    every = rows("customers", "customer").union(rows("sellers", "seller"))
    repaired = repair_names(every.select("place"), locations)
    found = lookup_join(every, repaired, "place", hot_keys=frequent_keys(every.select("place"), "place"), salt_columns=["id"])
    return found.select("source_table", "id", F.col("place.city").alias("raw_city"), F.col("repaired").alias("city"), "result")
