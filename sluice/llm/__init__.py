"""Preparation of text corpora for training language models.

Each module is one operator on Spark DataFrames; ``queries`` applies them to
the tables of a corpus with production settings.  Functions that run on
executors are pickled by value, so workers need only the installed libraries.
"""
