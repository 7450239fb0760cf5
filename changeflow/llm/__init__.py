"""Operators that prepare text for training language models.

Each module holds one operator over a DataFrame of documents; ``jobs`` applies
them to the stored tables of a corpus folder. Nothing else in the library
imports this package.
"""
