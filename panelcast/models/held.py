"""Cache arrays for reuse by tasks across Spark jobs.

Spark resends a cached partition to Python for every task, which takes several times as long as computing a tree
level's histograms from it. When shared storage is mounted on the workers, partitions therefore store only file
paths, and tasks memory-map the files. With any other storage, partitions store the arrays themselves.
"""

import mmap
import uuid

import numpy as np

# An in-memory array, or the path, dtype and shape of an array on disk.
CachedArray = np.ndarray | tuple[str, str, tuple[int, ...]]


def cache_array(array: np.ndarray, cache_dir: str | None) -> CachedArray:
    """Cache a non-empty array, on disk if ``cache_dir`` is given. Each task attempt writes its own files."""
    if cache_dir is None:
        return array
    path = f"{cache_dir}/{uuid.uuid4().hex}"
    with open(path, "xb") as file:
        file.write(np.ascontiguousarray(array))
    return path, array.dtype.str, array.shape


def opened(held: CachedArray | None) -> np.ndarray | None:
    """Load an array stored by ``cache_array`` for read-only use."""
    if not isinstance(held, tuple):
        return held
    path, dtype, shape = held
    with open(path, "rb", buffering=0) as file:
        return np.frombuffer(
            mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), dtype
        ).reshape(shape)
