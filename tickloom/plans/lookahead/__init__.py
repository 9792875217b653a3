"""Look-ahead jobs that measure the time until prices move higher or lower."""
