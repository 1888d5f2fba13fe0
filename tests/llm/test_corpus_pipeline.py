import numpy as np
import pytest

import corpus_pipeline


def test_empty_tables_pass_through(spark, tmp_path, monkeypatch):
    # Packing needs the tokenizer's files and has its own tests.
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:-1])
    docs = spark.createDataFrame([(1, "some words", "en"), (2, None, "en")], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    tables = {"documents": docs.limit(0), "labels": labels, "benchmark": spark.createDataFrame([], "item_id int, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == docs.columns and got.count() == 0
    docs.write.parquet(str(tmp_path / "more" / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "more" / "labels.parquet"))
    with pytest.warns(UserWarning, match="toxicity"):
        assert corpus_pipeline.without_toxic(spark, docs, str(tmp_path / "more")).count() == 2


def test_every_stage_works_on_what_the_one_before_kept(spark, small_dir, monkeypatch):
    kept = []

    def watched(stage):
        def run(session, docs, folder):
            kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
            return stage(session, docs, folder)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    assert len(kept) == 5 and all(later <= earlier for earlier, later in zip(kept, kept[1:], strict=False))
    # Toxic, copied and benchmark documents go; personal data only changes texts.
    assert len(kept[0]) > len(kept[1]) > len(kept[2]) and kept[3] == kept[4] and len(kept[4]) > len(kept[0]) / 2
    assert {r["doc_id"] for r in pieces} == kept[4]
    assert all(len(np.frombuffer(r["ids"], "<u4")) == r["length"] <= 1024 for r in pieces)
