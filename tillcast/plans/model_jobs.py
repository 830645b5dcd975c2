"""Jobs that train, evaluate, save and apply the demand models.

A trained tree model is found again by the sales files, options and
parameters it was trained with (see ``sales_model``), so scoring jobs
neither refit it nor read the sales to find it. ``gbt_train`` always fits.
Training rows are checkpointed before the fit, so a lost executor during
the many boosting rounds recomputes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.functions.calendar import holiday_calendar
from tillcast.operators import baseline as B
from tillcast.operators import gbt as G
from tillcast.operators.metrics import error_metrics, label_window_sums
from tillcast.operators.rollup import daily_rollup, lookback_bounds
from tillcast.operators.series import complete_forward_label, series_window
from tillcast.operators.split import assert_valid, drop_unlabelled
from tillcast.plans.features import build_feature_table, features_from_daily
from tillcast.plans.sales_jobs import AS_OF
from tillcast.plans.training import TrainingFrame, build_training_frame
from tillcast.session import cut_lineage, fresh_path, output_path
from tillcast.sources.sinks import write_parquet
from tillcast.sources.tables import input_files, read_pos_daily, sales_lines, table_path

log = logging.getLogger("tillcast")

KEY_COLS = [*S.KEYS, "ds"]


def _features(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return build_feature_table(read_pos_daily(spark, data_dir), as_of)


def _training(spark: SparkSession, data_dir: str, horizon: int = S.HORIZON_DAYS,
              holdout_days: int = S.HOLDOUT_DAYS, as_of: str = AS_OF) -> TrainingFrame:
    return build_training_frame(_features(spark, data_dir, as_of), horizon, holdout_days)


def sales_model(spark: SparkSession, data_dir: str, params: G.TreeParams = G.TreeParams(), as_of: str = AS_OF,
                horizon: int = S.HORIZON_DAYS, holdout_days: int = S.HOLDOUT_DAYS,
                frame: TrainingFrame | None = None, refit: bool = False,
                features: DataFrame | None = None) -> tuple[PipelineModel, str]:
    """The tree model trained on the sales of ``data_dir``, and its path.

    A model that an earlier job trained on the same files with the same
    options is loaded, without reading any sales, unless ``refit`` is set.
    ``frame`` is the training frame, or ``features`` the feature table, if
    the caller has built it already.
    """
    files = sorted(input_files(spark, table_path(data_dir, "pos_daily")))

    def train() -> DataFrame:
        if features is not None:
            return checked(frame or build_training_frame(features, horizon, holdout_days)).train
        return checked(frame or _training(spark, data_dir, horizon, holdout_days, as_of)).train

    return G.trained_model(spark, train, repr((files, str(as_of), horizon, holdout_days)), params, refit=refit)


class NothingToTrainOn(ValueError):
    """There are no labelled rows."""


def checked(tf: TrainingFrame) -> TrainingFrame:
    """The frame itself; ``ValueError`` when no model can be trained on it."""
    if tf.cutoff is None:
        raise NothingToTrainOn("no labelled rows to train on: the sales up to the end date are too short")
    assert_valid(tf.frame)
    return tf


def predict_holdout(model: PipelineModel, tf: TrainingFrame) -> DataFrame:
    return G.score(model, tf.holdout, [*KEY_COLS, S.LABEL_COL])


def eval_curve_frame(spark: SparkSession, model: PipelineModel, holdout: DataFrame) -> DataFrame:
    rmse = G.eval_curve(model, holdout)
    return spark.createDataFrame(
        [(i + 1, float(v)) for i, v in enumerate(rmse)], "round int, holdout_rmse double"
    )


def gbt_train(spark: SparkSession, data_dir: str, params: dict | str | None = None, as_of: str = AS_OF, horizon: int = S.HORIZON_DAYS,
              holdout_days: int = S.HOLDOUT_DAYS) -> DataFrame:
    """Fit the global tree model on the train rows; return holdout predictions.

    Also stores the model with its parameters and records the holdout loss
    per boosting round.
    """
    tf = _training(spark, data_dir, horizon, holdout_days, as_of)
    model, _ = sales_model(spark, data_dir, G.TreeParams().override(params), as_of, horizon, holdout_days, tf, refit=True)
    write_parquet(eval_curve_frame(spark, model, tf.holdout), output_path(spark, "tables", "gbt_eval_curve", data_dir),
                  label="gbt_eval_curve")
    return predict_holdout(model, tf)


def gbt_eval_curve(spark: SparkSession, data_dir: str, params: dict | str | None = None, as_of: str = AS_OF, horizon: int = S.HORIZON_DAYS,
                   holdout_days: int = S.HOLDOUT_DAYS) -> DataFrame:
    """Holdout RMSE after each boosting round of the trained model."""
    tf = _training(spark, data_dir, horizon, holdout_days, as_of)
    model, _ = sales_model(spark, data_dir, G.TreeParams().override(params), as_of, horizon, holdout_days, tf)
    return eval_curve_frame(spark, model, tf.holdout)


def model_roundtrip(spark: SparkSession, data_dir: str, as_of: str = AS_OF, horizon: int = S.HORIZON_DAYS,
                    holdout_days: int = S.HOLDOUT_DAYS) -> DataFrame:
    """Save the trained model to a new path, load it, and predict the holdout with both."""
    tf = _training(spark, data_dir, horizon, holdout_days, as_of)
    params = G.TreeParams()
    model, _ = sales_model(spark, data_dir, params, as_of, horizon, holdout_days, tf)
    path = fresh_path(spark, "models", "roundtrip")
    G.save_model(spark, model, path, params)
    loaded, record = G.load_model(spark, path)
    if record["params"] != json.loads(params.to_json()):
        raise ValueError("loaded model reports different parameters")
    inputs = [*KEY_COLS, *S.MODEL_INPUTS]
    saved = G.score(model, tf.holdout.select(*inputs), inputs).withColumnRenamed("yhat", "yhat_saved")
    both = G.score(loaded, saved, [*KEY_COLS, "yhat_saved"]).withColumnRenamed("yhat", "yhat_loaded")
    return both


def batch_score(spark: SparkSession, data_dir: str, as_of: str = AS_OF, horizon: int = S.HORIZON_DAYS,
                holdout_days: int = S.HOLDOUT_DAYS) -> DataFrame:
    """Predict every feature-table row with the trained model; without feature rows, there are no predictions."""
    features = _features(spark, data_dir, as_of)
    try:
        model, _ = sales_model(spark, data_dir, as_of=as_of, horizon=horizon, holdout_days=holdout_days)
    except NothingToTrainOn:
        if features.isEmpty():
            return features.select(*KEY_COLS, F.lit(None).cast("double").alias("yhat"))
        raise
    return G.score(model, features, KEY_COLS)


def fit_baseline_through(features: DataFrame, cutoff: dt.date, last: dt.date,
                          min_history: int = S.MIN_HISTORY) -> DataFrame:
    """Baseline fitted on rows up to ``cutoff``, forecasting every day to ``last``."""
    return B.fit_baseline(
        features.where(F.col("ds") <= F.lit(cutoff)), min_history=min_history,
        start=cutoff + dt.timedelta(days=1), end=last,
    )


def gate_metrics(tf: TrainingFrame, predictions: DataFrame, baseline_forecast: DataFrame,
                 features: DataFrame, threshold: float = S.WMAPE_THRESHOLD) -> dict:
    """WMAPE of the tree model and of the baseline on the holdout, and the gate."""
    gbt = error_metrics(predictions, y=S.LABEL_COL, names=("wmape",), count_name="n").first()
    windows = label_window_sums(
        features.select(*S.KEYS, "ds", "units"),
        baseline_forecast.select(F.lit(0).alias("run_id"), *S.KEYS, "ds", "yhat"),
        tf.horizon,
        require_units=False,
    ).select(*KEY_COLS, "yhat_h7")
    joined = tf.holdout.select(*KEY_COLS, S.LABEL_COL).join(windows, KEY_COLS, "inner")
    base = error_metrics(joined, y=S.LABEL_COL, yhat="yhat_h7", names=("wmape",), count_name="n").first()
    wmape_gbt = gbt["wmape"]
    return {
        "wmape_gbt": wmape_gbt,
        "wmape_baseline": base["wmape"] if base["n"] else None,
        "holdout_rows": int(gbt["n"] or 0),
        "baseline_rows": int(base["n"] or 0),
        "passed": bool(wmape_gbt is not None and wmape_gbt <= threshold),
    }


GATE_ROW = "wmape_gbt double, wmape_baseline double, holdout_rows bigint, baseline_rows bigint, passed boolean"


def evaluate_gate(spark: SparkSession, data_dir: str, threshold: float = S.WMAPE_THRESHOLD,
                  params: dict | str | None = None, as_of: str = AS_OF, horizon: int = S.HORIZON_DAYS,
                  holdout_days: int = S.HOLDOUT_DAYS) -> DataFrame:
    """Score the holdout with both models, report both WMAPEs, gate on the tree model."""
    features = cut_lineage(_features(spark, data_dir, as_of))
    tf = checked(build_training_frame(features, horizon, holdout_days))
    model, _ = sales_model(spark, data_dir, G.TreeParams().override(params), as_of, horizon, holdout_days, tf)
    last = features.agg(F.max("ds")).first()[0]
    fc = B.forecasts_of(cut_lineage(fit_baseline_through(features, tf.cutoff, last)))
    result = gate_metrics(tf, predict_holdout(model, tf), fc, features, threshold)
    row = spark.createDataFrame([tuple(result[k] for k in result)], GATE_ROW)
    write_parquet(row, output_path(spark, "tables", "evaluate_gate", data_dir), label="gate")
    return row


def seasonal_baseline(spark: SparkSession, data_dir: str, horizon: int = S.HORIZON_DAYS,
                      min_history: int = S.MIN_HISTORY, as_of: str = AS_OF) -> DataFrame:
    """Per eligible series, the next ``horizon`` days forecast by the seasonal baseline.

    Writes the forecast table and the per-series status table.
    """
    fit = B.fit_baseline(_features(spark, data_dir, as_of), horizon, min_history)
    dest = output_path(spark, "tables", "seasonal_baseline", data_dir)
    write_parquet(fit, f"{dest}/fit", label="baseline_fit")
    fit = spark.read.parquet(f"{dest}/fit")
    write_parquet(B.series_status(fit), f"{dest}/status", label="baseline_status")
    write_parquet(B.forecasts_of(fit), f"{dest}/forecast", label="baseline_forecast")
    return spark.read.parquet(f"{dest}/forecast")


def baseline_series_status(spark: SparkSession, data_dir: str, min_history: int = S.MIN_HISTORY, as_of: str = AS_OF) -> DataFrame:
    """Per series: feature-row count and whether the baseline fitted, was skipped, or failed."""
    return B.series_status(B.fit_baseline(_features(spark, data_dir, as_of), min_history=min_history))


def baseline_intervals(spark: SparkSession, data_dir: str, horizon: int = S.HORIZON_DAYS,
                       min_history: int = S.MIN_HISTORY, as_of: str = AS_OF) -> DataFrame:
    """Baseline with US holiday effects and 80 % forecast bounds."""
    pos = read_pos_daily(spark, data_dir)
    first, last = pos.agg(F.min(F.year("sale_date")), F.max(F.year("sale_date"))).first()
    calendar = holiday_calendar(spark, int(first or 1), int(last or 0) + 1)
    fit = B.fit_baseline(build_feature_table(pos, as_of), horizon, min_history,
                         holidays=calendar, intervals=True)
    return B.forecasts_of(fit, intervals=True)


def latest_rows(features: DataFrame) -> DataFrame:
    """The last feature row of every series."""
    columns = [c for c in features.columns if c not in (*S.KEYS, "ds")]
    last = features.groupBy(*S.KEYS).agg(F.max_by(F.struct("ds", *columns), "ds").alias("last"))
    return last.select(*S.KEYS, "last.*")


def last_sale_day(pos: DataFrame) -> dt.date | None:
    return pos.agg(F.max(F.to_date("sale_date"))).first()[0]


def weekly_forecast(spark: SparkSession, data_dir: str, as_of: str | None = None, dest: str | None = None) -> DataFrame:
    """Next week's demand of every series, by the tree model and by the seasonal baseline.

    ``as_of`` is the last sale day unless given. A series that stopped selling keeps its row, and ``last_ds`` shows
    it; one too short for the baseline has only the tree forecast. Writes the forecast table, to ``dest`` if given.
    """
    pos = read_pos_daily(spark, data_dir)
    as_of = str(as_of or last_sale_day(pos) or AS_OF)
    features = cut_lineage(build_feature_table(pos, as_of))  # training, scoring and the baseline all read it
    model, _ = sales_model(spark, data_dir, as_of=as_of, features=features)
    trees = G.score(model, latest_rows(features), [*S.KEYS, "ds"])
    baseline = B.forecasts_of(B.fit_baseline(features)).groupBy(*S.KEYS).agg(F.sum("yhat").alias("yhat_baseline"))
    both = trees.join(baseline, list(S.KEYS), "left").select(
        *S.KEYS, F.col("ds").alias("last_ds"), F.col("yhat").alias("yhat_gbt"), "yhat_baseline"
    )
    dest = dest or output_path(spark, "tables", "weekly_forecast", data_dir)
    write_parquet(both, dest, label="weekly_forecast")
    return spark.read.parquet(dest)


#: Trees of each replayed month: enough to compare months, quick to fit again and again.
REPLAY_TREES = G.TreeParams(n_estimators=60, max_depth=4, learning_rate=0.1)


def month_ends_before(day: dt.date, months: int) -> list[dt.date]:
    """The last days of the ``months`` calendar months before that of ``day``, the latest first."""
    ends = []
    for _ in range(months):
        day = day.replace(day=1) - dt.timedelta(days=1)
        ends.append(day)
    return ends


def rolling_backtest(spark: SparkSession, data_dir: str, months: int = 6, last_day: dt.date | None = None,
                     params: G.TreeParams = REPLAY_TREES) -> DataFrame:
    """Replay past month ends: what a model trained on the sales until then forecast, and what was sold.

    Each series is forecast from its last feature row, over its next seven sale days. ``naive`` is a week at the mean
    of its last seven. The months are those before ``last_day``, the last sale day unless given; one without any
    labelled row has no forecasts.
    """
    daily = cut_lineage(daily_rollup(sales_lines(read_pos_daily(spark, data_dir))))
    following = series_window().rowsBetween(1, S.HORIZON_DAYS)
    sold = daily.select(
        *S.KEYS, "ds", F.sum("units").over(following).alias("y"), F.count("*").over(following).alias("days")
    ).where((F.col("days") == S.HORIZON_DAYS) & F.col("y").isNotNull()).drop("days")
    forecasts = spark.createDataFrame([], "as_of date, store_id string, sku_id string, ds date, naive double, yhat double")
    last_day = last_day or daily.agg(F.max("ds")).first()[0]
    for as_of in month_ends_before(last_day, months) if last_day else []:
        known = daily.where(F.col("ds").between(*map(F.lit, lookback_bounds(as_of, S.LOOKBACK_DAYS))))
        features = cut_lineage(complete_forward_label(features_from_daily(known)))
        train = drop_unlabelled(features)
        if train.isEmpty():
            continue
        naive = (S.HORIZON_DAYS * F.coalesce("units_ma_7", F.lit(0.0))).alias("naive")
        rows = latest_rows(features).select("*", F.lit(as_of).alias("as_of"), naive)
        forecasts = forecasts.unionByName(G.score(G.fit_model(train, params), rows, forecasts.columns[:-1]))
    return forecasts.join(sold, [*S.KEYS, "ds"]).select("as_of", *S.KEYS, "ds", "y", "naive", "yhat")
