"""Preparing text corpora for language-model training.

Each module holds one operator on Spark DataFrames; ``jobs`` applies them to
a folder of tables.  Functions that run in Python workers are shipped by
value, so the workers need only the third-party packages, not this one.
"""
