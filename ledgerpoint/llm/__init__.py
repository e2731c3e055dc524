"""Operators that prepare web text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a ``run_*`` function that applies it to the tables of a data folder.
"""
