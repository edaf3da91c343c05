"""Measure the peak memory usage of a function call."""

import tracemalloc


def measure_peak_memory(func, *args):
    """Call `func` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
