"""Small test corpora and brute-force reference implementations for the corpus operator tests."""

import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from panelcast.sources.tables import create_small_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic languages, each with its own set of syllables to build words from.
SYLLABLES = {
    "xa": "ta ki mo ru ne sa to mi".split(),
    "xb": "sch ung ei ber lich au ß en".split(),
    "xc": "да ни ко ст ра ве ль по".split(),
}
# Names that the operators use for their output and temporary columns.
CLASHING_NAMES = """
    id label draw rank row root node keeper first size target positions position source_size fingerprint shard slot
    score quality_score lang_pred lang_score n_words licenses token_ids parity decoded sequence original cell vector
    weights other _result _row _rank _origin _draw _line _before _demand _file _first _group _original _metadata
""".split()


def generate_text(seed, n_words=120, language="xa"):
    """Generate deterministic sentences in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (id, text, language, source) tuples. The last two fields are optional."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_small_table(
        spark, [(*row, len(row[1] or "")) for row in padded_rows], DOCUMENTS_SCHEMA
    )


def with_clashing_columns(df):
    """Add columns whose names clash with the operators' own, plus a dotted name and a map column."""
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(
        {**extra_columns, "a.b": F.lit(1), "tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def read_table_rows(data_dir, name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def index_by_key(df, key="doc_id"):
    """Collect ``df`` into a dictionary of rows by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def min_reachable_ids(ids, adjacency):
    """Map each ID to the smallest ID in its connected component, given a symmetric adjacency matrix."""
    labels = np.array(ids)
    while True:
        new_labels = (
            np.where(adjacency, labels, labels[:, None])
            .min(axis=1, initial=labels.max())
            .clip(max=labels)
        )
        if np.array_equal(new_labels, labels):
            return dict(zip(ids, labels.tolist()))
        labels = new_labels


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
