"""Operators that prepare large text corpora for training language models.

Each module holds one operator over DataFrames of texts; ``jobs`` applies them
to the tables of one folder.
"""
