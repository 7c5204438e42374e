"""Tests for language span detection in mixed-language text."""

import pyarrow as pa
import pytest

from panelcast.llm.language import fit_language_model, detect_language_spans
from panelcast.llm.training import TrainingConfig
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60, language), language)
        for doc_id in range(20)
        for language in SYLLABLES
    ]
    return fit_language_model(
        create_documents_df(spark, rows), training=TrainingConfig(steps=100)
    )


def generate_sentences(seed, language):
    """Generate three synthetic sentences of thirty words each."""
    return "".join(
        f"{generate_text(100 * seed + i, 30, language).replace('.', '')}. "
        for i in range(3)
    )


def test_mixed_text_is_split_at_language_boundaries(model):
    segments = [
        (generate_sentences(seed, language), language)
        for seed, language in enumerate(("xa", "xc", "xb", "xa"), 1)
    ]
    text = "".join(segment for segment, _ in segments)
    _, spans, _ = model.spans(pa.array([segments[0][0], text, segments[0][0]]))
    assert [
        (text[start:end], language) for start, end, language, _ in spans
    ] == segments
    assert all(0.8 < score <= 1 for *_, score in spans)


def test_monolingual_text_returns_single_span_with_document_score(model):
    text = generate_sentences(1, "xb")
    score = model.probabilities(pa.array([text])).max()
    assert model.spans(pa.array([text])) == [
        [(0, len(text), "xb", pytest.approx(score))]
    ]


def test_spans_cover_edge_case_rows_without_gaps(spark, model):
    texts = [
        None,
        "",
        "12. 34",
        "é",
        "é",
        "\n\nда. \n",
        generate_text(1, 100_000, "xc"),
    ]
    spans_df = detect_language_spans(
        with_clashing_columns(
            create_documents_df(spark, [(None, text) for text in texts])
        ),
        model,
    )
    actual = [
        row.lang_spans
        for row in detect_language_spans(spans_df, model).select("lang_spans").collect()
    ]
    assert actual[:3] == [[]] * 3 and actual[3] == actual[4]
    for text, spans in zip(texts[3:], actual[3:], strict=True):
        assert [0, *(span.end for span in spans)] == [
            *(span.start for span in spans),
            len(text),
        ]
    assert detect_language_spans(create_documents_df(spark, []), model).collect() == []


def test_model_fit_on_empty_data_returns_single_undetermined_span(spark):
    assert fit_language_model(create_documents_df(spark, [])).spans(
        pa.array(["One. Two"])
    ) == [[(0, 8, "und", 0)]]
