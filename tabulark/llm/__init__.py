"""Preparing text for language-model training: archives, deduplication, filtering, mixing and packing.

Every operator takes a DataFrame and settings and returns a DataFrame; beside it stands the job of
``(spark, location)`` that applies it to a whole table. Nothing else in the package imports this one.
"""
