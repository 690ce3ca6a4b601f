"""Every query on a small folder: one row per document, page or query vector, and stable columns."""

from __future__ import annotations

import pytest

from frames import table_dir
from signalframe.llm import queries


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.encode_corpus, "documents"), (queries.judge_urls, "pages"), (queries.mix_corpus, "documents"), (queries.link_corpus, "documents"),
        (queries.score_toxicity, "documents"), (queries.report_personal_data, "documents"), (queries.report_secrets, "documents"),
    ],
)
def test_one_row_for_each_input_row(spark, query, table):
    root = table_dir("sf0.001")
    assert query(spark, root).count() == spark.read.parquet(f"{root}/{table}.parquet").count()


@pytest.mark.parametrize("query", [queries.pack_corpus, queries.count_section_tokens])
def test_every_document_is_covered(spark, query):
    root = table_dir("sf0.001")
    assert query(spark, root).select("doc_id").distinct().count() == spark.read.parquet(f"{root}/documents.parquet").count()


def test_ten_nearest_vectors(spark):
    assert queries.nearest_vectors(spark, table_dir("sf0.001")).groupBy("query_id").count().where("count != 10").count() == 0
