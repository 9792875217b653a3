"""Sources and sinks: tables, topics, message formats and collections."""
