"""Pipeline that turns raw documents into token ids in training order.

Documents are filtered by language confidence and quality, near-deduplicated, mixed according to a
source curriculum, and tokenized. Each stage takes the session, the previous stage's output and the
data directory, and its output is persisted before the next stage reads it.

In every stage, texts are never truncated; rows are not dropped for a null id, language or source;
columns outside ``DOCUMENT_COLUMNS`` are dropped regardless of name; and empty input gives empty output.
Duplicate rows are treated identically, except that near-deduplication keeps only one of them.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.language import fit_language_model, identify_language
from panelcast.llm.mixing import assign_positions, build_training_order, word_count
from panelcast.llm.pieces import encode_pieces
from panelcast.llm.quality import fit_quality_model, score_quality
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.sources import folders
from panelcast.sources.tables import with_stored_row_numbers, read_table, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Low enough to keep a text that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.45


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no dominant corpus language.

    The model is trained on documents with a language label, so all rows are dropped if none has one.
    """
    identified_df = identify_language(docs, fit_language_model(docs))
    return identified_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``; keep all if there are no labels."""
    scored_df = score_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    return scored_df.filter(F.col("quality_score") >= queries.MIN_QUALITY).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group; duplicate rows and empty texts also form groups."""
    documents_df = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(
        documents_df,
        shingle_words=queries.SHINGLE_WORDS,
        max_distance=queries.MAX_HAMMING_DISTANCE,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, repeated as often as they are sampled; texts with no words are excluded."""
    documents_df = docs.select(*DOCUMENT_COLUMNS)
    n_words = word_count("text")
    assigned_df = assign_positions(
        documents_df, queries.standard_schedule, n_words, max_epochs=queries.MAX_EPOCHS
    )
    return build_training_order(assigned_df).select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for a null text) and its training ``sequence`` number.

    ``sequence`` is the row number in the persisted mix. It is null unless the rows are read directly from one table.
    """
    try:
        numbered_df = with_stored_row_numbers(docs, "sequence")
    except AnalysisException:
        numbered_df = docs.withColumn("sequence", F.lit(None).cast("long"))
    encoded_df = encode_pieces(numbered_df, queries.load_default_codec())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id",
        "sequence",
        "lang",
        "source",
        "token_ids",
        n_tokens,
        "parity",
        "round_trip",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, persisting each output in ``work_dir`` or the session directory.

    If the latest run on the same input files in ``work_dir`` was interrupted, resume after its last
    completed stage. A completed run is never reused.
    """
    docs = read_table(spark, sf_dir, "documents")
    run_dir = _resolve_run_dir(spark, sf_dir, work_dir)
    for stage_name, stage in STAGES:
        if completed_path := _find_completed_stage(spark, run_dir, stage_name):
            docs = spark.read.parquet(completed_path)
            continue
        with folders.releasing_scratch(spark):
            docs = folders.write_and_reload(
                stage(spark, docs, sf_dir),
                f"{run_dir}/{stage_name}/{folders.generate_unique_name()}",
            )
    return docs


def _resolve_run_dir(spark: SparkSession, sf_dir: str, work_dir: str | None) -> str:
    """Return the directory of the interrupted run to resume, or a new run directory."""
    new_dir = folders.new_job_folder(spark, "corpus", work_dir)
    if not work_dir:
        return new_dir
    fingerprints = [
        folders.fingerprint_table(spark, table_path(sf_dir, table))
        for table in ("documents", "labels")
    ]
    parent_dir, input_digest, (last_stage, _) = (
        new_dir.rpartition("/")[0],
        folders.short_digest(fingerprints),
        STAGES[-1],
    )
    prior_runs = [
        f"{parent_dir}/{name}"
        for name in folders.list_names(spark, parent_dir)
        if name.endswith(input_digest)
    ]
    return (
        prior_runs[-1]
        if prior_runs and not _find_completed_stage(spark, prior_runs[-1], last_stage)
        else f"{new_dir}_{input_digest}"
    )


def _find_completed_stage(
    spark: SparkSession, folder: str, stage_name: str
) -> str | None:
    return folders.find_latest_complete_attempt(
        spark, f"{folder}/{stage_name}", "_SUCCESS"
    )
