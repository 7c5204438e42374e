"""Tests that sparse micro-batches stay out of Spark's cache, where they would grow in size."""

from panelcast.plans.streams import stream_flatten
from panelcast.streaming.flatten import FlattenStream
from tests.support import assert_tables_equal, run_reference_sql


def test_sparse_batches_are_materialized_to_files_instead_of_cached(
    spark, tiny_data, monkeypatch
):
    original_process = FlattenStream.process
    storage_states = []

    def spy_process(job, batch_df, batch_id):
        storage_states.append((batch_df.is_cached, bool(batch_df.inputFiles())))
        original_process(job, batch_df, batch_id)

    monkeypatch.setattr(FlattenStream, "process", spy_process)
    monkeypatch.setattr("panelcast.operators.segments.TASK_ROWS", 500)
    assert_tables_equal(
        stream_flatten(spark, tiny_data), run_reference_sql("stream_flatten", tiny_data)
    )
    assert storage_states == [(False, True)]
