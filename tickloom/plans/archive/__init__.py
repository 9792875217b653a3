"""Tick archive maintenance: merge, replay and compression."""
