"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame,
and a ``run_*`` function that applies it to the tables of a folder.
"""
