"""Decode, validate and answer scoring-service requests as DataFrame columns.

Bodies are parsed once with ``try_parse_json`` into a VARIANT. Shapes and
value types are checked with ``schema_of_variant``, so ``"3"`` or ``null``
as a feature value marks the request malformed, while an integer or a
decimal is a number. Nothing leaves the JVM until the model scores.

Routes:
    /predict        {"store_id": str, "sku_id": str, "features": {name: number}}
    /predict_batch  {"rows": [{"features": {name: number}}, ...]}
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.operators.configs import is_json_number

SINGLE_ROUTE = "/predict"
BATCH_ROUTE = "/predict_batch"


def _schema_starts(v: Column, prefix: str) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith(prefix), F.lit(False))


def _numeric_map(v: Column) -> Column:
    """``v`` is an object whose every member value is a JSON number."""
    members = F.try_variant_get(v, "$", "map<string,variant>")
    return _schema_starts(v, "OBJECT<") & F.coalesce(
        F.forall(F.map_values(members), is_json_number), F.lit(False)
    )


def _double_map(v: Column) -> Column:
    """The object ``v`` as a map of doubles (used once its values are known to be numbers)."""
    return F.try_variant_get(v, "$", "map<string,double>")


def decode_requests(log: DataFrame) -> DataFrame:
    """Add ``status``, ``n_items``, ``store_id``, ``sku_id`` and the parsed ``items``.

    ``items`` is an array of feature maps (one for a single request, one per
    element for a batch) and is NULL unless the request is 'ok'. A ``_row``
    id tells apart log rows that are exact copies of each other. Each body
    is parsed once, in its own projection, and every check reads the VARIANT.
    The log is dealt out first: parsing and scoring cost far more than reading,
    and a log that is one small file would keep a single task busy.
    """
    parsed = log.repartition("request_id", "received_at").select(
        F.monotonically_increasing_id().alias("_row"),
        "request_id",
        "received_at",
        "route",
        F.try_parse_json(F.col("body")).alias("_doc"),
    )
    doc = F.col("_doc")
    is_object = _schema_starts(doc, "OBJECT<")
    store = F.try_variant_get(doc, "$.store_id", "variant")
    sku = F.try_variant_get(doc, "$.sku_id", "variant")
    features = F.try_variant_get(doc, "$.features", "variant")
    single_ok = (
        is_object
        & F.coalesce(F.schema_of_variant(store) == "STRING", F.lit(False))
        & F.coalesce(F.schema_of_variant(sku) == "STRING", F.lit(False))
        & _numeric_map(features)
    )
    rows_v = F.try_variant_get(doc, "$.rows", "variant")
    rows = F.try_variant_get(doc, "$.rows", "array<variant>")
    element_ok = F.forall(
        rows, lambda r: _schema_starts(r, "OBJECT<") & _numeric_map(F.try_variant_get(r, "$.features", "variant"))
    )
    batch_ok = is_object & _schema_starts(rows_v, "ARRAY<") & F.coalesce(element_ok, F.lit(False))
    route = F.col("route")
    status = (
        F.when((route == SINGLE_ROUTE) & single_ok, F.lit("ok"))
        .when((route == BATCH_ROUTE) & batch_ok & (F.size(rows) == 0), F.lit("empty_batch"))
        .when((route == BATCH_ROUTE) & batch_ok, F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
    items = (
        F.when(route == SINGLE_ROUTE, F.array(_double_map(features)))
        .otherwise(F.transform(rows, lambda r: _double_map(F.try_variant_get(r, "$.features", "variant"))))
    )
    decoded = parsed.select(
        "_row",
        "request_id",
        "received_at",
        "route",
        status.alias("status"),
        items.alias("_items_all"),
        F.try_variant_get(doc, "$.store_id", "string").alias("_store"),
        F.try_variant_get(doc, "$.sku_id", "string").alias("_sku"),
    )
    ok = F.col("status") == "ok"
    single = F.col("route") == SINGLE_ROUTE
    return decoded.select(
        "_row",
        "request_id",
        "received_at",
        "route",
        "status",
        F.when(ok, F.size("_items_all")).when(F.col("status") == "empty_batch", F.lit(0))
        .cast("int").alias("n_items"),
        F.when(ok & single, F.col("_store")).alias("store_id"),
        F.when(ok & single, F.col("_sku")).alias("sku_id"),
        F.when(ok, F.col("_items_all")).alias("items"),
    )


def request_status(decoded: DataFrame) -> DataFrame:
    return decoded.select("request_id", "received_at", "route", "status", "n_items", "store_id", "sku_id")


def input_columns(features: Column, inputs: tuple[str, ...] = S.MODEL_INPUTS) -> list[Column]:
    """The model inputs read from a feature map by exact name; absent names give 0.0."""
    return [
        F.coalesce(F.try_element_at(features, F.lit(name)), F.lit(0.0)).alias(name) for name in inputs
    ]


def request_items(decoded: DataFrame, keep_row: bool = False) -> DataFrame:
    """One model-ready row per single request or batch element of the 'ok' requests."""
    exploded = decoded.where(F.col("status") == "ok").select(
        "_row", "request_id", "received_at", "store_id", "sku_id",
        F.posexplode("items").alias("position", "_features"),
    )
    cols = (["_row"] if keep_row else []) + ["request_id", "received_at"]
    return exploded.select(
        *cols,
        F.col("position").cast("int").alias("position"),
        "store_id",
        "sku_id",
        *input_columns(F.col("_features")),
    )


def request_features(decoded: DataFrame) -> DataFrame:
    """The feature map, as sent, of every single request and batch element of the 'ok' requests."""
    return decoded.where(F.col("status") == "ok").select(F.explode("items").alias("features"))


def answer_requests(decoded: DataFrame, score: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One response per log row: JSON for 'ok' requests, NULL otherwise.

    ``score`` maps a frame with the 12 input columns to the same frame plus
    ``yhat``. Every log row is exploded into its items (a row without items
    keeps one empty item), scored, and gathered back by its ``_row`` id in
    position order: one shuffle, no join. A group holds one request's items.
    """
    log_cols = ["_row", "request_id", "received_at", "route", "status", "store_id", "sku_id"]
    exploded = decoded.select(*log_cols, F.posexplode_outer("items").alias("position", "_features"))
    items = exploded.select(*log_cols, "position", *input_columns(F.col("_features")))
    scored = score(items)
    answer = F.when(F.col("position").isNotNull(), F.struct("position", "yhat"))
    gathered = scored.groupBy(*log_cols).agg(F.array_sort(F.collect_list(answer)).alias("_answers"))
    yhats = F.transform(F.col("_answers"), lambda a: a["yhat"])
    single_json = F.to_json(
        F.struct(F.col("store_id"), F.col("sku_id"), F.element_at(yhats, 1).alias("yhat"))
    )
    batch_json = F.to_json(F.struct(yhats.alias("yhat")))
    return gathered.select(
        "request_id",
        "received_at",
        "route",
        "status",
        F.when(F.col("status") != "ok", F.lit(None).cast("string"))
        .when(F.col("route") == SINGLE_ROUTE, single_json)
        .otherwise(batch_json)
        .alias("response"),
    )
