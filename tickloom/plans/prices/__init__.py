"""Resample irregular tick prices into bars, time grids and daily summaries."""
