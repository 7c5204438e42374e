"""Tests for each stage of the corpus pipeline, using documents with injected edge cases."""

from contextlib import suppress
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm.queries import load_default_codec
from panelcast.sources.tables import read_table, create_small_table
from tests.llm.support import (
    create_documents_df,
    read_table_rows,
    with_clashing_columns,
)


def read_stage_results(spark, data_dir, work_dir):
    """Run the pipeline and return each stage's output rows in file order."""
    corpus_pipeline.run(spark, str(data_dir), str(work_dir))
    files_by_stage = [
        sorted(work_dir.glob(f"corpus/*/{name}/*/part-*"))
        for name, _ in corpus_pipeline.STAGES
    ]
    return [
        [row for file in stage_files for row in pq.read_table(file).to_pylist()]
        for stage_files in files_by_stage
    ]


def test_each_stage_processes_previous_stage_output(spark, small_data, tmp_path):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_data, "documents")
    }
    labels = read_table_rows(small_data, "labels")
    good_ids, bad_ids = (
        {row["doc_id"] for row in labels if row["quality"] == quality}
        for quality in (1, 0)
    )
    long_text = max((texts[doc_id] for doc_id in good_ids), key=len)
    # Synthetic cases: no language, junk text, then exact, repeated, near and very long duplicates.
    injected_rows = [
        (-1, None),
        (-2, ""),
        (-3, "12 34 56"),
        (-4, long_text.replace(" ", "$$$ ")),
    ]
    injected_rows += [
        (5001, long_text),
        (5001, long_text),
        (None, long_text),
        (5002, f"{long_text} end"),
        (5003, f"{long_text} " * 40),
    ]
    docs_df = read_table(spark, small_data, "documents").union(
        create_documents_df(spark, injected_rows)
    )
    with_clashing_columns(docs_df).write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, small_data, "labels").write.parquet(f"{tmp_path}/labels.parquet")

    *stage_results, encoded_rows = read_stage_results(
        spark, tmp_path, tmp_path / "work"
    )
    assert all(
        tuple(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS for rows in stage_results
    )
    language_filtered_ids, quality_filtered_ids, deduplicated_ids, mixed_ids = (
        [row["doc_id"] for row in rows] for rows in stage_results
    )
    assert not {-1, -2, -3} & set(language_filtered_ids) and len(
        set(language_filtered_ids) & set(texts)
    ) >= 0.99 * len(texts)
    assert (
        -4 in set(language_filtered_ids) - set(quality_filtered_ids)
        and not bad_ids & set(quality_filtered_ids)
        and good_ids & set(language_filtered_ids) <= set(quality_filtered_ids)
    )
    assert {5001, 5002, 5003, None} <= set(quality_filtered_ids) - set(deduplicated_ids)
    assert (
        len({row["text"] for row in stage_results[2]})
        == len(deduplicated_ids)
        > 0.85 * len(quality_filtered_ids)
    )
    assert set(mixed_ids) < set(deduplicated_ids) and len(set(mixed_ids)) < len(
        mixed_ids
    )

    encoded_rows.sort(key=lambda row: row["sequence"])
    assert [(row["sequence"], row["doc_id"]) for row in encoded_rows] == list(
        enumerate(mixed_ids)
    )
    assert [
        row["token_ids"] for row in encoded_rows
    ] == load_default_codec().native.encode([texts[doc_id] for doc_id in mixed_ids])


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert read_stage_results(spark, tmp_path, tmp_path / "work") == [[]] * 5


def test_failed_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    def append_document(doc_id):
        create_documents_df(spark, [(doc_id, "word")]).write.mode("append").parquet(
            f"{tmp_path}/documents.parquet"
        )

    def run_pipeline(fail_at=None):
        """Run the pipeline and return the stages started and the output row count, or None for the count on failure."""
        started_stages = []

        def stub_stage(name, spark, docs_df, data_dir):
            started_stages.append(name)
            return (
                docs_df.filter(F.raise_error("stopped").isNull())
                if name == fail_at
                else docs_df
            )

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, partial(stub_stage, name)) for name in "abc"],
        )
        with suppress(PySparkException):
            return (
                started_stages,
                corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").count(),
            )
        return started_stages, None

    create_small_table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    append_document(1)
    assert run_pipeline(fail_at="b") == (["a", "b"], None)
    assert run_pipeline() == (["b", "c"], 1)
    assert run_pipeline(fail_at="c") == (["a", "b", "c"], None)
    append_document(2)
    assert run_pipeline() == (["a", "b", "c"], 2)


@pytest.mark.parametrize(("number", "n_rows"), list(enumerate([3, 5, 3, 3, 5])))
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, number, n_rows
):
    create_small_table(spark, [(None, None)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [
        (None, None),
        (1, ""),
        (2, "two words", "xa", "web"),
        (2, "two words", "xa", "web"),
        (None, "word"),
    ]
    _, stage = corpus_pipeline.STAGES[number]
    assert (
        len(
            stage(
                spark,
                with_clashing_columns(create_documents_df(spark, rows)),
                str(tmp_path),
            ).collect()
        )
        == n_rows
    )
