"""Preparing text, web pages and vectors for training language models, as Spark jobs over large tables.

Each module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to its table.  Nothing else in the library depends on this package.
"""
