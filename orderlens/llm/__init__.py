"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames and, at its end, the job
that runs it over the tables of a data folder.  Nothing outside this package
imports it.
"""
