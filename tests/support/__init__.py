"""Synthetic test data and result comparison helpers."""
