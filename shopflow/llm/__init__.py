"""Operators that clean, filter, deduplicate and pack text for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with their
parameters, and one job of ``(spark, data_dir)`` that applies it to a stored table.
"""
