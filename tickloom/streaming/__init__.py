"""Structured Streaming jobs.

Each job has a ``start_...`` function that takes its topics and a :class:`~.runtime.Run`, and a
``(spark, data_dir)`` entry point that replays captured tables through the job and returns the
published output.
"""
