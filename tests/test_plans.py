"""Physical-plan properties the jobs rely on at scale, read from ``explain`` output."""

from __future__ import annotations

import contextlib
import io
from tillcast.operators.metrics import usable_forecasts
from tillcast.operators.requests import answer_requests, decode_requests
from tillcast.plans import forecast_jobs as FJ
from tillcast.plans.features import build_feature_table
from tillcast.sources.tables import forecast_rows, read_forecasts, read_pos_daily, read_score_requests


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def operators(plan: str) -> list[str]:
    """Operator names of the plan tree (the part before the node details)."""
    tree = plan.split("\n\n\n")[0]
    names = []
    for line in tree.splitlines():
        line = line.strip().lstrip(":").strip().lstrip("+-").strip().lstrip("* ").strip()
        if line and not line.startswith("=="):
            names.append(line.split(" (")[0])
    return names


def test_feature_plan_two_shuffles_one_window_pushed_range(spark, sf0001):
    plan = plan_of(build_feature_table(read_pos_daily(spark, sf0001), "2025-12-31"))
    ops = operators(plan)
    assert ops.count("Exchange") == 2
    assert ops.count("Window") == 1 and ops.count("Sort") == 1
    assert "GreaterThanOrEqual(sale_date,2024-01-01T00:00)" in plan
    assert "LessThan(sale_date,2026-01-01T00:00)" in plan
    assert "ReadSchema: struct<store_id:string,sku_id:string,sale_date:timestamp_ntz,units_sold:double," in plan


def test_forecast_pairs_scan_only_forecast_days(spark, sf0001):
    plan = plan_of(FJ.forecast_actuals_join(spark, sf0001))
    assert "GreaterThanOrEqual(sale_date," in plan and "LessThan(sale_date," in plan
    assert "txn_id" not in plan and "ingested_at" not in plan


def test_forecast_dedup_is_a_hash_aggregate(spark, sf0001):
    ops = operators(plan_of(usable_forecasts(forecast_rows(read_forecasts(spark, sf0001)))))
    assert "HashAggregate" in ops and "SortAggregate" not in ops


def test_answering_requests_needs_no_join(spark, sf0001):
    def score(items):
        return items.withColumn("yhat", items["dow"])

    ops = operators(plan_of(answer_requests(decode_requests(read_score_requests(spark, sf0001)), score)))
    assert not any("Join" in op for op in ops)
    assert ops.count("Exchange") == 1
