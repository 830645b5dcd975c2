"""Model registry lookups, gated publishing and run-configuration resolution."""

from __future__ import annotations

import datetime as dt

from tillcast import schema as S
from tillcast.operators.registry import latest_versions, next_version, publish_if_passed, serving_versions
from tillcast.sources.tables import read_checked

T0 = dt.datetime(2024, 1, 1)


def registry(spark, rows):
    return spark.createDataFrame(
        [(vid, name, v, T0 + dt.timedelta(days=d), f"/m/{name}/{v}", "{}", w, de) for vid, name, v, d, w, de in rows],
        S.MODEL_VERSIONS,
    )


# Made-up registry rows for the test: repeats, ties, defaults and look-alike names.
ROWS = [
    (1, "demand", 1, 0, 0.3, False),
    (2, "demand", 3, 5, 0.2, True),
    (3, "demand", 7, 2, None, False),  # newest version although created earlier
    (3, "demand", 7, 2, None, False),  # exact repeat
    (4, "Demand", 2, 1, 0.1, False),
    (5, "demand ", 9, 1, 0.1, True),
    (6, "demand ", 9, 1, 0.1, True),  # same version, higher version_id wins
    (7, "prévision_île", 4, 3, 0.4, True),
    (8, "prévision_île", 5, 4, 0.4, True),
]


def test_latest_version_per_exact_name(spark):
    out = {r.display_name: r for r in latest_versions(registry(spark, ROWS)).collect()}
    assert set(out) == {"demand", "Demand", "demand ", "prévision_île"}
    assert (out["demand"].version, out["demand"].version_id) == (7, 3)
    assert out["demand "].version_id == 6


def test_serving_prefers_default(spark):
    out = {r.display_name: r for r in serving_versions(registry(spark, ROWS)).collect()}
    assert (out["demand"].version, out["demand"].chosen_by) == (3, "default")
    assert (out["Demand"].version, out["Demand"].chosen_by) == (2, "latest")
    assert out["prévision_île"].version == 5


def test_next_version(spark):
    reg = registry(spark, ROWS)
    assert next_version(reg, "demand")[0] == 8
    assert next_version(reg, "brand_new")[0] == 1


def test_publish_pass_appends_one_and_fail_appends_none(spark, scratch_dir):
    reg = registry(spark, ROWS)
    target = f"{scratch_dir}/versions"
    saved = []
    none = publish_if_passed(spark, reg, target, "demand", False, 0.5, f"{scratch_dir}/m0", saved.append)
    assert none.count() == 0 and saved == []
    row = publish_if_passed(spark, reg, target, "demand", True, 0.2, f"{scratch_dir}/m1", saved.append).first()
    assert (row.version, row.wmape, row.is_default, row.artifact_uri) == (8, 0.2, False, f"{scratch_dir}/m1")
    assert saved == [f"{scratch_dir}/m1"]
    appended = read_checked(spark, target, S.MODEL_VERSIONS).collect()
    assert len(appended) == 1 and appended[0].version == 8
    both = reg.unionByName(read_checked(spark, target, S.MODEL_VERSIONS))
    row2 = publish_if_passed(spark, both, target, "demand", True, 0.1, f"{scratch_dir}/m2", saved.append).first()
    assert row2.version == 9
    assert {r.artifact_uri for r in both.collect()}.isdisjoint({f"{scratch_dir}/m2"})


def configs(spark, params):
    rows = [(i, "demand", None, 0 if i == 0 else None, None, p) for i, p in enumerate(params)]
    return spark.createDataFrame(rows, S.RUN_CONFIGS)
