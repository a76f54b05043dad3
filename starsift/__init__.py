"""Starsift: PySpark jobs that turn noisy product-review feeds into trusted tables."""

__version__ = "0.1.0"
