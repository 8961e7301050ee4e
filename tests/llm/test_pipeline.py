"""The corpus pipeline on small tables written by the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    good, poor = "river stone light garden winter morning letter".split(), "buy click free win cash now".split()
    text = lambda words, n=80: " ".join(rng.choices(words, k=n) + [str(rng.random())])
    rows = [(i, text(good if i % 4 else poor), "en", f"s{i % 3}", 1) for i in range(400)]
    passage = " ".join(f"w{i}" for i in range(12))
    kept = [r for r in rows if r[0] % 4]
    rows += [(1000 + i, kept[i][1], "en", "s0", 1) for i in range(20)]
    rows += [(2000 + i, f"{text(good)} {passage} {text(good)}", "en", "s1", 1) for i in range(5)]
    rows += [(3000, None, None, None, None)]
    folder = str(tmp_path)
    write = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    write(rows, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, int(i % 4 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int", "labels")
    write([(1, passage)], "item_id long, text string", "benchmark")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    good_ids = {r[0] for r in kept}
    assert len(left["quality"] & good_ids) > 0.97 * len(good_ids)
    assert len({i for i in left["quality"] if i < 400} - good_ids) < 3
    assert not any(1000 <= i < 1020 and kept[i - 1000][0] in left["exact_dedup"] for i in left["exact_dedup"])
    assert not any(2000 <= i < 2005 for i in left["decontamination"])
    assert {i for i in left["near_dedup"] if i < 2000} == {i for i in left["decontamination"] if i < 2000}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} <= left["decontamination"]
