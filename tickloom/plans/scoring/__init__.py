"""Tick z-scores and analysis of subsequent price moves."""
