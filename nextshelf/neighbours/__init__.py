"""Nearest-neighbour search over tables of a unique ``id`` and a dense or sparse ``vector``."""
