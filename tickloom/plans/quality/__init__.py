"""Feed quality checks: failed polls, malformed messages, late ticks, gaps and stale prices."""
