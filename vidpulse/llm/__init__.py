"""Operators that prepare web-scale text for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames with
its own parameters, and a ``query`` function that applies it to the tables of a
folder.  Nothing else in the library imports this package.
"""
