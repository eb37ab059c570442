"""Operators that prepare text corpora for language-model training.

Each module holds one operator working on DataFrames, and a query function
``(spark, tables_dir)`` that applies it to a whole stored table.
"""
