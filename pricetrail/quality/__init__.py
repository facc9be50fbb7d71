"""Data quality checks. Each check returns its violating rows, so an empty result is a pass."""
