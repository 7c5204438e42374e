"""Tests that computing bin edges keeps only one copy of each chunk of rows in memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from panelcast.models import bins
from panelcast.models.inputs import MISSING_SENTINEL


def test_chunk_is_filled_and_sorted_without_extra_copies():
    values = np.random.default_rng(0).normal(size=(30_000, 20))
    list_array = pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, 20),
        pa.array(values.ravel(), mask=values.ravel() > 1),
    )
    batches = pa.table({"cells": list_array}).to_batches(7000)
    filled = bins._to_filled_matrix(pa.Table.from_batches(batches)["cells"])
    np.testing.assert_array_equal(
        filled, np.where(values > 1, MISSING_SENTINEL, values).T
    )

    tracemalloc.start()
    sketch_points = list(bins._compute_sketch_points(100, batches))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(sketch_points) == 20 and peak_bytes < 1.5 * values.nbytes
