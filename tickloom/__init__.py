"""Moving statistics, z-scores and look-ahead analytics for price ticks, on Spark."""

__version__ = "0.1.0"
