"""City repair against brute force, and what the audits must add up to."""

from __future__ import annotations

import os

import pytest

from compare import data_root
from orderlens.plans import audits, cities, orders, reviews
from orderlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_cities_equal_brute_force(spark, folder):
    known: dict[str, set] = {}
    for r in read_table(spark, folder, "geolocation").collect():
        known.setdefault(r.geolocation_zip_code_prefix, set()).add(cities.fold(r.geolocation_city))
    found = {(r.source_table, r.id): (r.raw_city, r.city, r.result) for r in cities.repair_city_names(spark, folder).collect()}
    count = 0
    for table, kind in (("customers", "customer"), ("sellers", "seller")):
        for r in read_table(spark, folder, table).collect():
            count, raw = count + 1, r[f"{kind}_city"]
            best = min(((edits(cities.fold(raw), c), c) for c in known.get(r[f"{kind}_zip_code_prefix"], ())), default=(9, ""))
            expected = (cities.fold(raw), "unknown") if best[0] > 2 else (best[1], "corrected" if best[0] else "known")
            assert found[table, r[f"{kind}_id"]] == (raw, *expected)
    assert len(found) == count


def test_city_laws(spark):
    # Made-up places: the same name in several spellings, a typing error, an unknown prefix and missing names.
    locations = [("1", "São Paulo"), ("1", "sao  paulo"), ("1", "Santos"), ("2", "santa"), ("2", "santo"), ("3", None), (None, "x")] * 2
    names = ["SAO PAULO", " São\tPaulo ", "são paulo", "sao paolo", "sant", None, ""]
    places = spark.createDataFrame([((z, n),) for z in ("1", "2", "9", None) for n in names], "place struct<zip:string,city:string>")
    repair = lambda df: {r.place: (r.repaired, r.result) for r in cities.repair_names(df, spark.createDataFrame(locations, "zip string, city string")).collect()}
    found = repair(places)
    assert {found["1", n] for n in names[:3]} == {("sao paulo", "known")} and found["1", "sao paolo"] == ("sao paulo", "corrected")
    assert found["2", "sant"] == ("santa", "corrected") and found["9", "sant"] == found[None, "sant"] == ("sant", "unknown")
    assert found["1", None] == (None, "unknown") and found["9", ""] == ("", "unknown")
    again = repair(spark.createDataFrame([((p.zip, city),) for p, (city, _) in found.items()], places.schema))
    assert all(again[p.zip, city][0] == city for p, (city, _) in found.items())


def test_reasons_split_the_facts(spark, folder):
    reasons = audits.review_exclusion_reasons(spark, folder)
    ids = lambda df: sorted(r.order_id for r in df.collect())
    assert ids(reasons.where("reason = 'kept'")) == ids(orders.feature_table(spark, folder))
    assert ids(reasons.where("reason IN ('kept', 'incomplete')")) == ids(orders.order_facts(spark, folder))


def test_quarantine_holds_the_orphans(spark, folder, tmp_path):
    tables = {name: read_table(spark, folder, name) for reference in audits.REFERENCES for name in (reference[0], reference[2])}
    for row in audits.quarantine_orphans(tables, str(tmp_path / "aside")).collect():
        aside = spark.read.parquet(str(tmp_path / "aside" / f"{row.table_name}.{row.column_name}"))
        assert aside.columns == tables[row.table_name].columns or set(aside.columns) == set(tables[row.table_name].columns)
        assert aside.count() == row.orphans
        assert row.rows == tables[row.table_name].count()


def test_words_ignore_case_and_form(spark):
    # Made-up comments.
    rows = [("Peça BOA", None, 5), ("peça", "boa, boa! 😀\r\n2 kg", 1), (None, " ", 4), ("peca", "", None)]
    table = spark.createDataFrame(rows + rows[:1], "review_comment_title string, review_comment_message string, review_score int")
    found = {r.word: (r.reviews, r.positive_reviews) for r in reviews.count_words_by_outcome(table).collect()}
    assert found == {"peça": (2, 1), "boa": (2, 1), "2": (1, 0), "kg": (1, 0), "peca": (1, 0)}
