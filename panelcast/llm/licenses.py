"""Detect license names, notices and full texts in documents by template matching."""

from collections.abc import Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import with_batch_columns, iter_word_blocks
from panelcast.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from panelcast.llm.template_markup import NORMALIZATION_TABLE, compile_template

LICENSE_MATCH_SCHEMA = "struct<start: long, end: long, label: string, kind: string>"


class LicenseScanner:
    """Matches compiled templates. Each automaton runs only on texts that contain all its mandatory words."""

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        self._automata = [
            (template, compile_template(template.markup)) for template in templates
        ]
        self._vocabulary = frozenset().union(
            *(automaton.mandatory for _, automaton in self._automata)
        )

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int, str, str]], float]:
        """Return the word count, the sorted matches and the fraction of words they cover."""
        normalized, n_words, seen_words = text.translate(NORMALIZATION_TABLE), 0, set()
        for words in iter_word_blocks(normalized):
            n_words += len(words)
            seen_words |= self._vocabulary.intersection(words)
        matches = sorted(
            (start, end, template.label, template.kind)
            for template, automaton in self._automata
            if automaton.mandatory <= seen_words
            for start, end in automaton.spans(
                chain.from_iterable(iter_word_blocks(normalized))
            )
        )
        n_covered = max_end = 0
        for start, end, _, _ in matches:
            n_covered += max(end - max(start, max_end), 0)
            max_end = max(max_end, end)
        return n_words, matches, n_covered / max(n_words, 1)


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
) -> DataFrame:
    """Add ``n_words``, the ``licenses`` matched anywhere in the text, and ``license_share``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Each match has
    zero-based ``start`` and ``end`` word offsets (end exclusive) and its template's ``label`` and
    ``kind``. Matches from different templates may overlap, and all are returned. ``license_share`` is the fraction
    of words covered by matches: near 1 for a license file, small for a text with only a notice.

    Null texts are treated as empty, with no matches and a share of 0. Long texts are scanned in full, in
    blocks of words. Duplicate rows are kept with identical results, existing output columns are overwritten, and
    empty input gives an empty result. No shuffle is required.
    """
    scanner = LicenseScanner(templates)

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return list(
            zip(*(scanner.scan(content or b"") for content in texts.to_pylist()))
        )

    output_schema = (
        f"n_words long, licenses array<{LICENSE_MATCH_SCHEMA}>, license_share double"
    )
    return with_batch_columns(
        docs, F.col(text).cast("binary"), scan_batch, output_schema
    )
