"""Tests for the document queries on empty tables and on tables with nulls, duplicates and column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from panelcast.llm import queries
from panelcast.sources.tables import create_small_table
from tests.llm.support import create_documents_df, generate_text, with_clashing_columns

DOCUMENT_QUERIES = (
    queries.quality_scores,
    queries.jump_shards,
    queries.simhash_groups,
    queries.sentence_pieces,
    queries.license_findings,
    queries.language_predictions,
    queries.curriculum_mix,
)
EDGE_CASE_ROWS = [
    (None, None),
    (None, "two words"),
    (-1, ""),
    *[(2, generate_text(1), "xa", "web")] * 2,
    (3, "\0 é 梦", None, ""),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_queries_return_one_row_per_document(spark, tmp_path, rows):
    labels_df = create_small_table(
        spark, [(row[0], None) for row in rows], "doc_id long, quality int"
    )
    with_clashing_columns(create_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with_clashing_columns(labels_df).write.parquet(f"{tmp_path}/labels.parquet")
    with ThreadPoolExecutor() as pool:
        results = list(
            pool.map(
                lambda query: query(spark, str(tmp_path)).collect(), DOCUMENT_QUERIES
            )
        )
    for result in results:
        assert sorted((row.doc_id for row in result), key=str) == sorted(
            (row[0] for row in rows), key=str
        )
    assert all(row.size <= row.taken <= 3 * row.size for row in results[-1])
