"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; the last function of
each module binds it to the tables of a data folder. Nothing else in the
library imports this subpackage.
"""
