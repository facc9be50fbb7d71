"""Build the six marts from staged lines: store price breakdown by recipient and changes over time."""
