"""The stages in sequence on small tables."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.cases import words


def test_stages_drop_what_they_should(spark, tmp_path):
    clean = [" ".join(words(120, seed)) for seed in range(30)]
    near = clean[0].split()
    near[60] = "changed"
    rows = list(enumerate([*clean, clean[3], " ".join(near), "$$$ %%% " * 60, "short", None]))
    docs = spark.createDataFrame([(n, text, f"host{n % 3}") for n, text in rows], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(n, 1) for n in range(25)] + [(32, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted({r.doc_id for r in packed.collect()}) == list(range(30))
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
