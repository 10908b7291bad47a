"""Operators that prepare text for language-model training.

Each module holds one operator: it takes DataFrames, selects the columns it
needs by name (other columns never clash with its own) and returns a new
DataFrame.  ``jobs`` applies them to the tables of an extract folder.
"""
