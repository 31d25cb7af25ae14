"""Every job that has reference SQL returns the same rows as DuckDB running it.

Run on the smallest scale and on the table copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_same_rows, data_root, duck_views
from orderlens.plans import modeling, orders, reviews

#: Jobs whose reference SQL has another name or stands in another module.
NAMED_APART = [
    (orders.class_balance, modeling.CLASS_BALANCE_SQL),
    (orders.feature_table, modeling.FEATURE_TABLE_SQL),
    (orders.translate_categories, orders.TRANSLATED_PRODUCTS_SQL),
    (reviews.clean_reviews, reviews.CLEANED_REVIEWS_SQL),
]
PLAN_MODULES = ["reviews", "orders", "profiling", "histograms", "sales", "modeling", "ingest", "audits", "foresight"]


def _pairs():
    out = [pytest.param(job, sql, id=job.__name__) for job, sql in NAMED_APART]
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"orderlens.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        for name in sorted(dir(mod)):
            if not (name.isupper() and name.endswith("_SQL")):
                continue
            job = getattr(mod, name[:-4].lower(), None)
            if job is None or getattr(job, "__module__", None) != mod.__name__:
                continue
            out.append(pytest.param(job, getattr(mod, name), id=f"{mod_name}.{job.__name__}"))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    return folder, duck_views(folder)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same_rows(job(spark, folder), con, sql)
