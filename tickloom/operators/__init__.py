"""Time-series operators that Spark lacks, designed so that no symbol has to fit in one task."""
