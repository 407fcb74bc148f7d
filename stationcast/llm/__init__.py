"""Operators that prepare text corpora for training language models.

Each module holds one operator as a general function over DataFrames, plus
the query that applies it to the tables of a base folder.  Nothing else in
the library imports this subpackage.
"""
