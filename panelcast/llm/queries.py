"""Queries that run each corpus operator on its full input table in a data directory."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.embedding_dedup import cluster_similar_vectors
from panelcast.llm.language import fit_language_model, identify_language
from panelcast.llm.license_templates import NAME
from panelcast.llm.licenses import scan_licenses
from panelcast.llm.maxscore import quantised_terms, search_top_k
from panelcast.llm.mixing import (
    MixingSchedule,
    Source,
    assign_positions,
    build_training_order,
    word_count,
)
from panelcast.llm.pieces import SentencePieceCodec, encode_pieces
from panelcast.llm.quality import fit_quality_model, score_quality
from panelcast.llm.sharding import shard_for_key, write_shards
from panelcast.llm.simhash import cluster_near_duplicates
from panelcast.sources.folders import new_job_folder, materialize, materialize_steps
from panelcast.sources.tables import read_table

MIN_QUALITY = 0.3
N_SHARDS = 24
# Size of the document ID, which is added to the text size of each stored document.
ID_BYTES = 8
MIN_COSINE = 0.93
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, found.vec_id,
           list_dot_product(query.weights, found.weights)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS found ON found.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of them from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, 5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def jump_shards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards and return each one's location, plus its shard if one shard were added."""
    docs = read_table(spark, data_dir, "documents")
    sharded_df = write_shards(docs, new_job_folder(spark, "shards", work_dir), N_SHARDS)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", N_SHARDS + 1).alias("grown_shard"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label by cosine similarity."""
    return cluster_similar_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, label="label"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints."""
    docs = read_table(spark, data_dir, "documents")
    clusters_df = cluster_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize every document and report SentencePiece parity and whether decoding round-trips."""
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"), load_default_codec(tokenizer_dir)
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "token_ids", n_tokens, "parity", "round_trip")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license name matches (the base findings) and list all its license labels."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    findings_df = scanned_df.withColumn(
        "base", F.filter("licenses", lambda finding: finding["kind"] == NAME)
    )
    return findings_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("licenses.label").alias("labels"),
        F.col("license_share").alias("score"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of them from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 4)
    predictions_df = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources into a training order and return each document's sampled word count and first position."""

    def build_result() -> DataFrame:
        docs = read_table(spark, data_dir, "documents")
        sizes_df = materialize(
            docs.select("doc_id", "source", word_count("text").alias("size"))
        )
        assigned_df = assign_positions(
            sizes_df, standard_schedule, F.col("size"), max_epochs=MAX_EPOCHS
        )
        assigned_df = materialize(
            assigned_df.withColumn("row", F.monotonically_increasing_id())
        )
        usage = materialize(build_training_order(assigned_df)).groupBy("row")
        usage = usage.agg(
            F.sum("size").alias("taken"), F.min("position").alias("first_position")
        )
        joined_df = assigned_df.join(usage, "row", "left").fillna({"taken": 0})
        return joined_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_position",
        )

    return materialize_steps(spark, build_result)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by quantised inner product for every 50th embedding, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings").withColumn(
        "terms", quantised_terms("embedding", 256)
    )
    return search_top_k(
        vectors_df, vectors_df.filter(F.col("vec_id") % 50 == 0), 5, skip_own=True
    )


def standard_schedule(sources: list[Source]) -> MixingSchedule:
    """Build a schedule that warms up from equal shares, with ``SOURCE_WEIGHTS`` as round-robin overall weights."""
    return MixingSchedule.warming_up(dict(zip(sources, cycle(SOURCE_WEIGHTS))))


def load_default_codec(tokenizer_dir: str | None = None) -> SentencePieceCodec:
    """Load ``TOKENIZER_MODEL_FILE`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return SentencePieceCodec.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _join_distinct_labels(labels_col: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels_col)), ",")
