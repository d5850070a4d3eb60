"""Every job and the pipeline on the small tables."""

import corpus_pipeline
from cropsignal.llm import queries


def test_pipeline_keeps_clean_documents(spark, data_dir):
    base = str(data_dir / "sf0.001")
    docs = queries.table(spark, base, "documents")
    before = docs
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, base).cache()
        assert 0 < after.count() <= before.count(), name
        if name != "pieces":
            assert after.columns == docs.columns
        before = after
    assert before.where("not lossless").isEmpty()


def test_quality_of_held_out_labels(spark, data_dir):
    base = str(data_dir / "sf0.01")
    scored = queries.document_quality(spark, base).where("held_out")
    judged = scored.join(queries.table(spark, base, "labels"), "doc_id").select("predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in judged) / len(judged) > 0.9


def test_pipeline_drops_documents_without_an_id(spark, data_dir):
    base = str(data_dir / "sf0.001")
    passage = spark.read.parquet(f"{base}/benchmark.parquet").where("size(split(text, ' ')) > 20").first().text
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(7, text), (None, text + " more"), (None, passage), (None, "a text of its own without any id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, base)
    assert {tuple(r) for r in once.collect()} == {rows[0], *rows[2:]}
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, base)
    assert {tuple(r) for r in clean.collect()} == {*rows[:2], *rows[3:]}
