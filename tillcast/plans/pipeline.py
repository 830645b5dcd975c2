"""The end-to-end training run: features, split, both models, gate, publish.

Every stage writes its output to the run folder before the next stage
reads it, so a failure late in the run (or a lost executor) never forces a
recomputation from the raw till lines.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.operators import baseline as B
from tillcast.operators import gbt as G
from tillcast.operators.registry import publish_if_passed
from tillcast.operators.metrics import error_metrics
from tillcast.plans.features import build_feature_table, features_from_daily
from tillcast.plans.model_jobs import checked, fit_baseline_through, gate_metrics, predict_holdout
from tillcast.plans.sales_jobs import AS_OF
from tillcast.plans.serving_jobs import registry_versions, registry_path
from tillcast.plans.training import build_training_frame
from tillcast.session import fresh_path
from tillcast.sources.sinks import write_parquet
from tillcast.sources.tables import read_pos_daily, table_path

log = logging.getLogger("tillcast")

# Tree preset of the training pipeline.
PIPELINE_TREES = G.TreeParams(n_estimators=600, max_depth=8, learning_rate=0.04)

RUN_ROW = (
    "feature_rows bigint, train_rows bigint, holdout_rows bigint, wmape_gbt double, "
    "wmape_baseline double, passed boolean, published_version bigint"
)


def run_training(spark: SparkSession, pos: DataFrame, versions: DataFrame, run_dir: str, registry_dir: str,
                 as_of: str = AS_OF, horizon: int = S.HORIZON_DAYS, holdout_days: int = S.HOLDOUT_DAYS,
                 params: G.TreeParams = PIPELINE_TREES, threshold: float = S.WMAPE_THRESHOLD,
                 display_name: str = "demand_gbt", min_history: int = S.MIN_HISTORY) -> dict:
    """Run every stage; return the run summary (see ``RUN_ROW``)."""
    feature_rows = write_parquet(build_feature_table(pos, as_of), f"{run_dir}/features", label="features")
    features = spark.read.parquet(f"{run_dir}/features")
    tf = checked(build_training_frame(features, horizon, holdout_days))
    train_rows = write_parquet(tf.train, f"{run_dir}/train", label="train")
    holdout_rows = write_parquet(tf.holdout, f"{run_dir}/holdout", label="holdout")
    model = G.fit_model(tf.train, params)
    last = features.agg(F.max("ds")).first()[0]
    write_parquet(fit_baseline_through(features, tf.cutoff, last, min_history), f"{run_dir}/baseline_fit",
                  label="baseline_fit")
    forecast = B.forecasts_of(spark.read.parquet(f"{run_dir}/baseline_fit"))
    gate = gate_metrics(tf, predict_holdout(model, tf), forecast, features, threshold)
    write_parquet(spark.createDataFrame([tuple(gate.values())], ", ".join(
        f"{k} {t}" for k, t in zip(gate, ("double", "double", "bigint", "bigint", "boolean"))
    )), f"{run_dir}/gate", label="gate")

    def save(uri: str) -> None:
        G.save_model(spark, model, uri, params)

    published = publish_if_passed(
        spark, versions, registry_dir, display_name, gate["passed"], gate["wmape_gbt"],
        fresh_path(spark, "models", display_name), save, params.to_json(),
    ).collect()
    return {
        "feature_rows": feature_rows,
        "train_rows": train_rows,
        "holdout_rows": holdout_rows,
        "wmape_gbt": gate["wmape_gbt"],
        "wmape_baseline": gate["wmape_baseline"],
        "passed": gate["passed"],
        "published_version": published[0]["version"] if published else None,
    }


def forecast_training_run(spark: SparkSession, data_dir: str, registry_dir: str | None = None,
                          **options) -> DataFrame:
    """End-to-end training run over ``data_dir``; one summary row.

    The registry is the ``model_versions`` table of ``data_dir`` plus the
    rows this library appended under ``registry_dir`` (default: a folder of
    the workspace that belongs to ``data_dir``).
    """
    registry_dir = registry_dir or registry_path(spark, data_dir)
    versions = registry_versions(spark, table_path(data_dir, "model_versions"), registry_dir)
    run_dir = fresh_path(spark, "runs", "training")
    summary = run_training(spark, read_pos_daily(spark, data_dir), versions, run_dir, registry_dir, **options)
    return spark.createDataFrame([tuple(summary.values())], RUN_ROW)


# Tree preset of the quick smoke run.
SMOKE_TREES = G.TreeParams(n_estimators=300, max_depth=6, learning_rate=0.05)

SUMMARY_ROW = (
    "feature_rows bigint, series bigint, train_rows bigint, holdout_rows bigint, mae double, "
    "rmse double, wmape double, mape double, bias double, passed boolean"
)


def panel_forecast_run(spark: SparkSession, daily: DataFrame, run_dir: str, params: G.TreeParams = SMOKE_TREES,
                       horizon: int = S.HORIZON_DAYS, holdout_days: int = S.HOLDOUT_DAYS,
                       threshold: float = S.WMAPE_THRESHOLD, labeller: str = "placeholder") -> DataFrame:
    """Smoke run over a daily panel: features, split, trees, holdout metrics and gate.

    With the placeholder label and ``SMOKE_TREES`` this is the classic smoke run.
    Saves the model and writes the metrics and gate record under ``run_dir``.
    """
    feature_rows = write_parquet(features_from_daily(daily), f"{run_dir}/features", label="features")
    features = spark.read.parquet(f"{run_dir}/features")
    series = features.select(*S.KEYS).distinct().count()
    tf = checked(build_training_frame(features, horizon, holdout_days, labeller=labeller))
    model = G.fit_model(tf.train, params)
    G.save_model(spark, model, f"{run_dir}/model", params)
    m = error_metrics(predict_holdout(model, tf), y=S.LABEL_COL).first()
    passed = bool(m["wmape"] is not None and m["wmape"] <= threshold)
    row = (
        feature_rows, series, tf.train.count(), m["n_pairs"],
        m["mae"], m["rmse"], m["wmape"], m["mape"], m["bias"], passed,
    )
    result = spark.createDataFrame([row], SUMMARY_ROW)
    write_parquet(result, f"{run_dir}/metrics", label="metrics")
    return result


__all__ = ["forecast_training_run", "run_training", "panel_forecast_run", "PIPELINE_TREES", "SMOKE_TREES"]
