"""Training takes over a thousand histogram passes, so per-pass worker overhead must stay low."""

import gc
import resource
import weakref
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from types import SimpleNamespace

import numpy as np

from wickline.ml.histograms import Level, Split, assign_leaves, level_histograms

ROWS = 50_000


def run_in_subprocess(func: Callable[[], int]) -> int:
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(func).result()


def run_histogram_pass() -> None:
    sample_mask = SimpleNamespace(value=np.full((2, ROWS // 8), 255, np.uint8))
    partition = (
        0,
        0,
        np.zeros((16, ROWS), np.uint8),
        np.ones(ROWS, np.int8),
        np.zeros(ROWS),
    )
    ((_, root_histogram),) = level_histograms(
        {0: Level(1, {}, [0], 32, sample_mask)}, {0: []}, [partition]
    )
    assert root_histogram[0, 0] == complex(2 * ROWS, ROWS)


def objects_searched_after_a_pass() -> int:
    run_histogram_pass()
    return len(gc.get_objects())


def test_worker_gc_skips_library_objects_after_a_pass():
    assert run_in_subprocess(objects_searched_after_a_pass) < 1000


def pages_fetched_by_later_passes() -> int:
    run_histogram_pass()
    run_histogram_pass()
    page_faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    for _ in range(20):
        run_histogram_pass()
    return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - page_faults_before


def test_later_passes_reuse_allocated_memory():
    assert run_in_subprocess(pages_fetched_by_later_passes) < 6000


def test_batch_is_freed_immediately_after_leaf_assignment():
    bins = np.array([[0, 1, 2, 3]], np.uint8)
    bins_ref = weakref.ref(bins)
    assert assign_leaves({0: Split(0, 0, 1), 2: Split(0, 2, 3)}, bins).tolist() == [
        1,
        3,
        3,
        4,
    ]
    del bins
    assert bins_ref() is None
