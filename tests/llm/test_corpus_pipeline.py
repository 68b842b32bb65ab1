"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_takes_effect(spark, documents, prose, scratch_dir):
    passage, question = prose(60), prose(15)
    clean = [(k, prose(150)) for k in range(10)]
    copies = [(20, clean[3][1]), (21, clean[4][1] + " end")]
    shared = [(30, prose(150) + " " + passage), (31, passage + " " + prose(150))]
    leaked = [(40, prose(80) + " " + question + " " + prose(80))]
    bad = [(50, "too short"), (51, None), (52, "spam " * 100)]
    documents(clean + copies + shared + leaked + bad).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(rows) == [*range(10), 30, 31]
    assert all(rows[k]["decoded"].replace("</w>", " ").split() for k in rows)
    assert rows[0]["n_chars"] == len(clean[0][1]) and rows[30]["n_chars"] < len(shared[0][1]) - len(passage) + 2


def test_empty_documents(spark, documents, scratch_dir):
    documents([]).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
