"""Operators that prepare text corpora for training language models.

Each module holds one operator (DataFrame in, DataFrame out); ``queries`` applies
them to a folder of tables with production parameters.
"""
