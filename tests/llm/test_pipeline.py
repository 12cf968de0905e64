import pytest

import corpus_pipeline
from tokenledger.llm.corpus import read_documents

from .samples import SCHEMA


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_each_stage_keeps_the_columns_of_documents(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    docs = read_documents(spark, folder)
    columns, ids = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, folder).cache()
        kept = {r[0] for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids, name
        assert i == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
        ids = kept


def test_stages_on_an_empty_table(spark, small_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
