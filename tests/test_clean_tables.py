"""Jobs on a small, fully clean table folder: empty quarantines and empty diffs still read back."""

import datetime as dt
import os

import pytest

from aurum import jobs
from aurum.sources import schemas

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def clean_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clean-tables"))
    # Made-up, perfectly clean tables: one symbol, daily quotes, a matching stored history.
    quotes = [(i, "AUF1", T(2026, 1, 1 + i, 12), None, None, None, 2000.0 + i, None, 1, T(2026, 1, 1 + i, 13))
              for i in range(5)]
    tables = {
        "quotes": quotes,
        "instruments": [("AUF1", "gold", "gold", "USD", "troy_ounce", 1.0, "X", D(2000, 1, 1), None, [])],
        "load_batches": [(1, "p", D(2026, 1, 1), D(2026, 1, 31), T(2026, 1, 1), T(2026, 1, 6), "succeeded", 5, None)],
        "price_history": [(1, "AUF1", "2025-12-31", "250.00", "229.17", "218.75", "187.50", None)],
        "weight_units": [("troy_ounce", 31.1034768)],
        "purity_grades": [("24K", 24, 1.0)],
        "tax_rates": [("none", 0.0)],
        "fx_rates": [("SAR", D(2026, 1, 2), 3.75, T(2026, 1, 2, 18))],
    }
    for name, data in tables.items():
        spark.createDataFrame(data, schemas.BY_NAME[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__ and n != "wide_close_unpivot")


@pytest.mark.parametrize("name", JOBS)
def test_jobs_run_on_clean_tables(spark, clean_tables, name):
    df = getattr(jobs, name)(spark, clean_tables)
    df.count()


def test_clean_quarantines_are_empty_or_usable(spark, clean_tables):
    assert jobs.history_quarantine(spark, clean_tables).count() == 0
    reasons = {r.reason for r in jobs.quote_quarantine(spark, clean_tables).collect()}
    assert reasons == {None}
    assert jobs.incremental_refresh(spark, clean_tables).count() == 1 + 31


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name in ("quotes", "instruments", "load_batches", "price_history", "weight_units", "purity_grades",
                 "tax_rates", "fx_rates"):
        spark.createDataFrame([], schemas.BY_NAME[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_jobs_run_on_empty_tables(spark, empty_tables, name):
    assert getattr(jobs, name)(spark, empty_tables).count() == 0
