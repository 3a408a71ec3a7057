"""Operators that prepare text corpora for training language models.

Each module holds one operator of DataFrames and a ``run_<job>(spark, root)`` function that
applies it to a whole table under ``root``. Nothing else in the library imports this package.
"""
