"""Tests for the pricetrail library."""
