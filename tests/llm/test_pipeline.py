"""The corpus pipeline as a whole, over documents made up for the test, odd rows and clashing columns included."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_decides_and_all_columns_come_through(spark, scratch_dir):
    words = random.Random(3)
    common = "the river runs past old stone houses where people talk about weather and bread every quiet morning".split()

    def prose(n=80):
        return " ".join(words.choices(common, k=n)) + "."

    def junk():
        return " ".join("".join(words.choices("#$%&@01zxq", k=9)) for _ in range(60))

    item = "which large river runs past the seven old stone houses of the northern town answer the silver river of the hills"
    copy = prose()
    texts = [prose() for _ in range(120)] + [junk() for _ in range(60)]
    special = {200: copy, 201: copy, 202: prose(40) + " " + item + " " + prose(40), 203: prose() + " write to jane.roe@example.com today", 204: None, 205: ""}
    rows = [(k, t, "en", "web" if k % 3 else None, len(t or ""), k, "mine") for k, t in [*enumerate(texts), *special.items()]]
    rows.append(rows[5])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_id long, quality string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(k, int(k < 120), 0) for k in range(0, 180, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    kept, docs = {}, spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{k}")
        docs = spark.read.parquet(f"{scratch_dir}/{k}")
        kept[name] = sorted(r.doc_id for r in docs.collect())
        assert all(r.row_id == r.doc_id and r.quality == "mine" for r in docs.collect())
    good, single, clean, last = kept.values()
    assert set(range(120)) | {200, 201, 202, 203} <= set(good) and not set(range(120, 180)) & set(good) and good.count(5) == 2
    assert single.count(5) == 1 and 200 in single and 201 not in single
    assert set(single) - set(clean) == {202} and last == clean
    assert "jane.roe" not in next(r.text for r in docs.collect() if r.doc_id == 203)
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row_id", "quality"]

    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(last)
