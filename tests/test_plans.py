"""Plan shape: every job stays in the JVM, never pairs all rows, and never funnels into one task."""

import contextlib
import io
import os

import pytest

from aurum import jobs

# Jobs whose result is built lazily from the tables (publishing jobs read back written tables).
JOBS = [name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
        and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")

# Jobs that price every day under every row of a parameter table.
PAIRING_JOBS = dict.fromkeys(("tax_scenarios", "purity_grade_prices"), ("CartesianProduct", "BroadcastNestedLoopJoin"))


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    allowed = PAIRING_JOBS.get(name, ())
    bad = [node for node in FORBIDDEN if node in text and node not in allowed]
    assert not bad, f"{name} plans {bad}"


def test_trend_view_deals_out_the_filled_days_before_its_only_sort(spark, data_dir):
    text = plan_text(jobs.trend_view(spark, os.path.join(data_dir, "sf0.001")))
    above_fill = text[:text.index("Generate")]
    assert above_fill.count("Sort") == 1 and above_fill.index("Sort") < above_fill.index("Exchange")


def test_backfill_pushes_filters_and_prunes_columns(spark, data_dir):
    text = plan_text(jobs.karat_prices(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,2000-01-01T00:00)" in text
    assert "ReadSchema: struct<seq:bigint,symbol:string,ts:timestamp_ntz,close:double>" in text
