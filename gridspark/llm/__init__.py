"""Preparing text corpora: link trust, near and exact duplicates, benchmark leaks,
token counts, page extraction, quality, personal data and packing.

Every module works on DataFrames and keeps its own query at the end: a function
of ``(spark, sf_dir)`` that applies the operator to its whole table.
"""
