"""The stages keep the columns, narrow the rows down and end in tokens."""

import corpus_pipeline
from tests.conftest import folder


def test_stages_over_small_and_odd_tables(spark):
    for name in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{folder(name)}/documents.parquet")
        columns, rows = docs.columns, docs.count()
        result = corpus_pipeline.run(spark, folder(name))
        assert result.columns == [*columns, "token_ids"]
        assert 0.5 * rows < result.count() < rows
        assert result.where("text is null or size(token_ids) = 0").count() == 0


def test_every_stage_takes_no_rows(spark):
    docs = spark.read.parquet(f"{folder('sf0.001')}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder("sf0.001")).count() == 0
