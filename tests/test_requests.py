"""Request decoding and mapping, against hand-made bodies and a plain-Python check."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.operators.requests import answer_requests, decode_requests, request_items, request_status
from tillcast.sources.tables import read_score_requests

T0 = dt.datetime(2025, 10, 1, 12, 0, 0)
FULL = {name: float(i) for i, name in enumerate(S.MODEL_INPUTS)}

# Made-up request bodies for the test, including broken ones.
BODIES = [
    ("/predict", json.dumps({"store_id": "S1", "sku_id": "K1", "features": FULL})),
    ("/predict", json.dumps({"sku_id": "K1", "store_id": "S1", "features": {"dow": 3, "Units_Lag_1": 9, "dow ": 1}})),
    ("/predict", json.dumps({"store_id": "S1", "features": FULL})),  # no sku_id
    ("/predict", json.dumps({"store_id": "S1", "sku_id": "K1", "features": {"dow": None}})),
    ("/predict", json.dumps({"store_id": "S1", "sku_id": "K1", "features": {"dow": "3"}})),
    ("/predict", json.dumps({"store_id": 5, "sku_id": "K1", "features": {}})),
    ("/predict", '{"store_id": "S1", "sku_id": "K1", "features": {"dow": 1'),  # truncated
    ("/predict_batch", json.dumps({"rows": [{"features": {"dow": 1}}, {"features": {"dow": 2}}, {"features": {}}]})),
    ("/predict_batch", json.dumps({"rows": []})),
    ("/predict_batch", json.dumps({"rows": [{"features": {"dow": True}}]})),
    ("/predict_batch", json.dumps({"rows": [{"nofeatures": 1}]})),
    ("/predict_batch", json.dumps({"rows": {"features": {}}})),
    ("/other", json.dumps({"rows": []})),
]


def log_frame(spark, bodies=BODIES):
    rows = [(i, T0 + dt.timedelta(minutes=i), route, body) for i, (route, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, S.SCORE_REQUESTS)


def expected_status(route: str, body: str) -> tuple[str, int | None]:
    """Plain-Python statement of the request rules."""
    def number(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    def feature_map(v):
        return isinstance(v, dict) and all(number(x) for x in v.values())

    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    if route == "/predict":
        ok = isinstance(doc.get("store_id"), str) and isinstance(doc.get("sku_id"), str) and feature_map(doc.get("features"))
        return ("ok", 1) if ok else ("malformed", None)
    if route == "/predict_batch":
        rows = doc.get("rows")
        if not isinstance(rows, list) or not all(isinstance(r, dict) and feature_map(r.get("features")) for r in rows):
            return "malformed", None
        return ("empty_batch", 0) if not rows else ("ok", len(rows))
    return "malformed", None


def test_statuses_of_made_up_bodies(spark):
    got = [(r.status, r.n_items) for r in request_status(decode_requests(log_frame(spark))).orderBy("request_id").collect()]
    assert got == [expected_status(route, body) for route, body in BODIES]


def test_statuses_match_plain_python_on_the_log(spark, sf001, odd):
    for folder in (sf001, odd):
        decoded = request_status(decode_requests(read_score_requests(spark, folder))).collect()
        bodies = read_score_requests(spark, folder).collect()
        got = sorted((r.request_id, str(r.received_at), r.status, r.n_items) for r in decoded)
        want = sorted((b.request_id, str(b.received_at), *expected_status(b.route, b.body)) for b in bodies)
        assert got == want, os.path.basename(folder)


def test_keys_only_for_ok_singles(spark):
    rows = request_status(decode_requests(log_frame(spark))).orderBy("request_id").collect()
    assert (rows[0].store_id, rows[0].sku_id) == ("S1", "K1")
    assert rows[2].store_id is None  # malformed single
    assert rows[7].store_id is None  # batch


def test_items_map_names_exactly_and_fill_zero(spark):
    items = request_items(decode_requests(log_frame(spark))).orderBy("request_id", "position").collect()
    first = items[0]
    assert [first[c] for c in S.MODEL_INPUTS] == [FULL[c] for c in S.MODEL_INPUTS]
    second = items[1]
    assert second.dow == 3.0 and second.units_lag_1 == 0.0  # 'Units_Lag_1' and 'dow ' are unknown
    batch = [r for r in items if r.request_id == 7]
    assert [(r.position, r.dow) for r in batch] == [(0, 1.0), (1, 2.0), (2, 0.0)]
    assert all(r.store_id is None for r in batch)
    assert {r.request_id for r in items} == {0, 1, 7}


def test_answers_keep_every_log_row_in_order(spark):
    def score(items):
        return items.withColumn("yhat", items["dow"] * 10.0)

    decoded = decode_requests(log_frame(spark)).persist()
    out = {r.request_id: r for r in answer_requests(decoded, score).collect()}
    assert len(out) == len(BODIES)
    assert json.loads(out[0].response) == {"store_id": "S1", "sku_id": "K1", "yhat": FULL["dow"] * 10.0}
    assert json.loads(out[7].response) == {"yhat": [10.0, 20.0, 0.0]}
    assert out[8].response is None and out[6].response is None and out[8].status == "empty_batch"


def test_exact_copies_get_their_own_answer(spark):
    bodies = [BODIES[7], BODIES[7]]
    rows = [(1, T0, route, body) for route, body in bodies]  # the same log row twice
    log = spark.createDataFrame(rows, S.SCORE_REQUESTS)

    def score(items):
        return items.withColumn("yhat", items["dow"])

    out = answer_requests(decode_requests(log).persist(), score).collect()
    assert len(out) == 2 and all(json.loads(r.response) == {"yhat": [1.0, 2.0, 0.0]} for r in out)


def test_a_log_in_one_file_is_answered_by_several_tasks(spark):
    log = log_frame(spark, BODIES * 20).coalesce(1)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        tasks = decode_requests(log).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set(setting, before)
    assert tasks > 1
