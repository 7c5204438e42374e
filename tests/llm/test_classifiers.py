"""Tests for the quality and language classifiers: gradients, training samples and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.batches import PAD_SYMBOL, iter_byte_windows
from panelcast.llm.language import (
    BidirectionalGru,
    fit_language_model,
    identify_language,
)
from panelcast.llm.quality import QualityModel, fit_quality_model, score_quality
from panelcast.llm.training import TrainingConfig, collect_texts, sample_per_class
from panelcast.sources.tables import read_table, create_small_table
from tests.llm.support import (
    SYLLABLES,
    index_by_key,
    create_documents_df,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

FAST_TRAINING = TrainingConfig(steps=60)
LABELS_SCHEMA = "doc_id long, quality int"


def assert_gradients(weights, gradients, loss_fn, rng):
    for weight, gradient in zip(weights, gradients, strict=True):
        perturbation = rng.normal(size=weight.shape) * 1e-7
        weight += perturbation
        loss_plus = loss_fn()
        weight -= 2 * perturbation
        loss_minus = loss_fn()
        weight += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_convolution_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = QualityModel(
        *(rng.normal(0, 0.3, weight.shape) for weight in QualityModel.random(5, 3, rng))
    )
    texts = pa.array([generate_text(1, 40), "", "ab ab ab ab", generate_text(2, 900)])
    labels = np.array([1, 0, 0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    assert_gradients(model, model.gradients(texts, labels), compute_loss, rng)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = BidirectionalGru(
        *(weight.astype(float) for weight in BidirectionalGru.random(4, 3, rng))
    )
    symbols = rng.integers(97, 103, (12, 3))
    classes = np.array([2, 0, 1])
    symbols[7:, 1] = PAD_SYMBOL

    def compute_loss():
        return -np.log(network.label(symbols)[:, classes, np.arange(3)])[
            symbols != PAD_SYMBOL
        ].mean()

    assert_gradients(network, network.gradients(symbols, classes), compute_loss, rng)


def test_gru_uses_bidirectional_context_and_ignores_padding():
    network = BidirectionalGru.random(4, 2, np.random.default_rng(0))

    def predict_middle(*symbols):
        return network.label(np.array(symbols)[:, None])[1, 0, 0]

    assert predict_middle(1, 2, 3) != predict_middle(9, 2, 3) and predict_middle(
        1, 2, 3
    ) != predict_middle(1, 2, 9)
    assert predict_middle(1, 2, 3) == pytest.approx(
        predict_middle(1, 2, 3, PAD_SYMBOL, PAD_SYMBOL)
    )


def test_overlapping_windows_cover_every_byte_ngram():
    texts = [bytes(range(n)) for n in (0, 1, 10, 11, 17, 18, 200)]
    ngrams = [set() for _ in texts]
    for text_indices, symbols in iter_byte_windows(
        pa.array([b"skipped", *texts])[1:], 10, 3, 4
    ):
        for text_index, window in zip(text_indices, symbols.T.tolist()):
            ngrams[text_index] |= {
                bytes(window[start : start + 4])
                for start in range(7)
                if window[start + 3] != PAD_SYMBOL
            }
    assert ngrams == [
        {text[start : start + 4] for start in range(len(text) - 3)} for text in texts
    ]


def test_sample_respects_limits_regardless_of_partitioning(spark):
    text = F.when(F.col("id") % 3 == 0, F.lit("copy")).otherwise(
        F.rpad(F.col("id").cast("string"), 50, "x")
    )
    df = spark.range(6000).select(
        text.cast("binary").alias("text"), (F.col("id") < 9).alias("label")
    )
    config = TrainingConfig(max_rows=100, max_bytes=4000)
    samples = []
    for input_df in (df, df.repartition(5)):
        sampled_df, class_counts = sample_per_class(input_df, "text", config)
        assert class_counts == {True: 9, False: 5991} and sampled_df.count() == 7 + 50
        samples.append(
            {
                label: texts.to_pylist()
                for label, texts in collect_texts(sampled_df, 2, config).items()
            }
        )
    assert samples[0] == samples[1]
    assert (
        len(samples[0][True]) == 7 and 1900 < sum(map(len, samples[0][False])) <= 2000
    )


def test_quality_accuracy_on_held_out_documents(spark, medium_data):
    scored_df = queries.quality_scores(spark, medium_data)
    assert "Exchange" not in get_physical_plan(scored_df)
    predictions = index_by_key(scored_df)
    assert len(predictions) == len(read_table_rows(medium_data, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions.values()
    )
    for quality, min_recall in ((0, 0.93), (1, 0.99)):
        class_predictions = [
            predictions[row["doc_id"]]
            for row in read_table_rows(medium_data, "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean(
                [row.predicted == quality for row in class_predictions if row.held_out]
            )
            >= min_recall
        )


def test_language_accuracy_on_held_out_documents(spark, small_data):
    predictions = index_by_key(queries.language_predictions(spark, small_data))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    pairs = [
        (predictions[row["doc_id"]], row["lang"])
        for row in read_table_rows(small_data, "documents")
    ]
    assert (
        np.mean([row.lang_pred == language for row, language in pairs if row.held_out])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tiny_data, tmp_path):
    id_hash = F.crc32(F.col("doc_id").cast("string"))
    quality = F.when(id_hash % 5 == 0, 1 - F.col("quality")).otherwise(F.col("quality"))
    language = F.when(id_hash % 4 == 2, "xx").otherwise(F.col("lang"))
    for name, overrides in (
        ("labels", {"quality": quality}),
        ("documents", {"lang": language, "source": F.lit("")}),
    ):
        read_table(spark, tiny_data, name).withColumns(overrides).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for query in (queries.quality_scores, queries.language_predictions):
        assert index_by_key(query(spark, str(tmp_path))) == index_by_key(
            query(spark, tiny_data)
        )


def test_quality_scoring_handles_edge_cases_and_uses_full_text(spark):
    # Synthetic low-quality text: prose with symbols after every word.
    def generate_junk(seed, n_words=120):
        return generate_text(seed, n_words).replace(" ", "#$# ")

    train_df = create_documents_df(
        spark,
        [(n, generate_text(n) if n % 2 else generate_junk(n)) for n in range(40)]
        + [(40, None), (None, "x")],
    )
    labels_df = create_small_table(
        spark,
        [(n, n % 2) for n in range(41)] * 2 + [(None, 1), (3, None), (5, 7), (99, 0)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(
        with_clashing_columns(train_df),
        with_clashing_columns(labels_df),
        training=FAST_TRAINING,
    )
    texts = [
        None,
        "",
        generate_text(50, 300_000),
        generate_text(51, 2000) + generate_junk(52, 20_000),
        generate_text(53),
        generate_text(53),
    ]
    scored_df = score_quality(
        with_clashing_columns(
            create_documents_df(spark, [(None, text) for text in texts])
        ),
        model,
    )
    (
        null_score,
        empty_score,
        long_score,
        junk_suffix_score,
        original_score,
        duplicate_score,
    ) = (row.quality_score for row in scored_df.collect())
    assert (
        0 <= null_score == empty_score <= 1
        and long_score > 0.9
        and junk_suffix_score < 0.1
        and original_score == pytest.approx(duplicate_score)
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_quality_falls_back_to_smoothed_prior_without_both_classes(
    spark, labels, score
):
    docs_df = create_documents_df(spark, [(1, "one"), (2, "two")])
    scored_df = score_quality(
        docs_df,
        fit_quality_model(docs_df, create_small_table(spark, labels, LABELS_SCHEMA)),
    )
    assert [row.quality_score for row in scored_df.collect()] == pytest.approx(
        [score] * 2
    )


def test_language_identification_handles_edge_cases_and_uses_full_text(spark):
    train_rows = [
        (n, generate_text(n, 60, language), language)
        for language in SYLLABLES
        for n in range(10)
    ]
    train_rows += [
        (None, None, "xa"),
        (1, "no language", None),
        (2, "1234", "digits"),
    ] * 2
    model = fit_language_model(
        with_clashing_columns(create_documents_df(spark, train_rows)),
        training=FAST_TRAINING,
    )
    assert model.languages == tuple(SYLLABLES)
    texts = [
        None,
        "",
        "12 + 3 = 15",
        generate_text(20, 3000, "xb") + generate_text(21, 100_000, "xc"),
        *[generate_text(22, 9, "xb")] * 2,
    ]
    predictions = identify_language(
        with_clashing_columns(
            create_documents_df(spark, [(None, text) for text in texts])
        ),
        model,
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "xc",
        "xb",
        "xb",
    ]
    assert [row.lang_score for row in predictions[:3]] == [
        0,
        0,
        0,
    ] and 0.9 < predictions[3].lang_score < 0.99
    assert identify_language(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0)), ([(1, "word", "xa")], ("xa", 1))]
)
def test_skips_training_with_fewer_than_two_languages(spark, known, expected):
    predictions_df = identify_language(
        create_documents_df(spark, [(1, "text")]),
        fit_language_model(create_documents_df(spark, known)),
    )
    assert predictions_df.select("lang_pred", "lang_score").first() == expected
