"""Track farm-to-retail food prices, from a statistics office's raw releases to data marts."""

__version__ = "0.1.0"
