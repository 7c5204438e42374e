"""Streaming jobs that process all available input and return the resulting stored table.

Given a ``work_dir``, each job resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.fitting import fit_model
from panelcast.models.model import add_predictions
from panelcast.models.runs import METRICS_FILE, Run, save_run
from panelcast.models.specs import Learner, ModelSpec
from panelcast.operators.selection import labelled_in_years
from panelcast.plans.defaults import FORECAST_SETTINGS, TRAIN_YEARS
from panelcast.plans.stored import load_flattened_rows
from panelcast.schema import (
    FAMILY_SCORES,
    FILE_NAME,
    LINE_NO,
    DEFAULT_PANEL_COLUMNS,
    PREDICTION,
    ROW_KEY,
    TARGET,
    VALUE_COLUMNS,
    YEAR,
)
from panelcast.sources.csv_files import write_lines_in_parts, scan_files
from panelcast.sources.folders import (
    find_latest_complete_attempt,
    materialize,
    get_resumable_folder,
    generate_unique_name,
)
from panelcast.sources.tables import BATCH_BYTES, read_table, stream_table
from panelcast.streaming.flatten import FlattenStream, ScoringStream
from panelcast.streaming.forecasts import ForecastErrorStream, union_feeds
from panelcast.streaming.indicators import IndicatorStream
from panelcast.streaming.ingest import (
    CsvIngestStream,
    select_accepted_records,
    validate_lines,
)
from panelcast.streaming.strategy import StrategyStream


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive and quarantine invalid lines, starting with the archived files."""
    job = CsvIngestStream(
        spark, get_resumable_folder(spark, "stream_csv_ingest", work_dir)
    )
    lines_df = read_table(spark, data_dir, "panel_lines")
    landing_dir = find_latest_complete_attempt(
        spark, f"{job.folder}/landing", "_SUCCESS"
    )
    if landing_dir is None:
        landing_dir = f"{job.folder}/landing/{generate_unique_name()}"
        write_lines_in_parts(lines_df, landing_dir)
    job.catch_up(scan_files(spark, landing_dir, in_parts=True, batch_bytes=BATCH_BYTES))
    panel_df = (
        job.panel.read()
        if job.panel.batches()
        else select_accepted_records(validate_lines(lines_df.limit(0)))
    )
    return panel_df.select(
        FILE_NAME, LINE_NO, YEAR, *DEFAULT_PANEL_COLUMNS.group, *VALUE_COLUMNS
    )


def stream_flatten(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge a stream of sparse rows into one dense, up-to-date row per date and entity."""
    job = FlattenStream(spark, get_resumable_folder(spark, "stream_flatten", work_dir))
    job.catch_up(stream_table(spark, data_dir, "panel_raw"))
    return job.groups.read().select(
        *DEFAULT_PANEL_COLUMNS.group,
        "first_row_id",
        "n_rows",
        "restated",
        *VALUE_COLUMNS,
    )


def stream_indicators(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain prices, bands, relative strength and trend flags, correcting them for late-arriving rows."""
    job = IndicatorStream(
        spark, get_resumable_folder(spark, "stream_indicators", work_dir)
    )
    job.catch_up(stream_table(spark, data_dir, "daily_returns"))
    return job.current()


def stream_information_ratio(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the strategy's daily returns and cumulative information ratio."""
    job = StrategyStream(
        spark, get_resumable_folder(spark, "stream_information_ratio", work_dir)
    )
    job.catch_up(stream_table(spark, data_dir, "daily_returns"))
    return job.current()


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join forecasts to returns regardless of arrival order and maintain monthly errors per model."""
    job = ForecastErrorStream(
        spark, get_resumable_folder(spark, "stream_forecast_errors", work_dir)
    )
    forecasts_df, returns_df = (
        stream_table(spark, data_dir, name) for name in ("forecasts", "daily_returns")
    )
    job.catch_up(union_feeds(forecasts_df, returns_df))
    return job.current()


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    learner: Learner = FORECAST_SETTINGS,
) -> DataFrame:
    """Score streaming news rows with a saved model, updating each day's forecast as more rows arrive.

    The model is trained on the first run only; a resumed stream reuses it.
    """
    job_dir = get_resumable_folder(spark, "stream_model_scoring", work_dir)
    score_cols = FAMILY_SCORES["global"]
    output_cols = (*DEFAULT_PANEL_COLUMNS.group, *score_cols, PREDICTION)
    run_dir = find_latest_complete_attempt(spark, f"{job_dir}/model", METRICS_FILE)
    if run_dir is None:
        history_df = load_flattened_rows(spark, data_dir, work_dir).filter(
            labelled_in_years(TRAIN_YEARS)
        )
        train_df = materialize(history_df.select(*ROW_KEY, TARGET, *score_cols))
        model = fit_model(train_df, ModelSpec(score_cols, learner=learner))
        if model is None:
            return add_predictions(train_df, prediction=None).select(*output_cols)
        run_dir = save_run(
            spark, f"{job_dir}/model/{generate_unique_name()}", model, {}
        ).folder
    job = ScoringStream(spark, job_dir, Run.load(spark, run_dir).model())
    job.catch_up(stream_table(spark, data_dir, "panel_unlabeled"))
    return job.groups.read().select(*output_cols)
