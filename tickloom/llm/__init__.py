"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. The operators take and return DataFrames, and
:mod:`.queries` applies each of them to the tables in a data directory.
"""
