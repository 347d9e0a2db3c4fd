"""Operators for preparing language-model training corpora.

Every operator takes DataFrames and column names, reads only the columns it is
told to, and returns its own columns, so extra columns of the input never clash.
``jobs`` wires the operators to the tables of a data folder.
"""
