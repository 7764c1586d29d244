"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; `queries` applies them to a folder of
stored tables.  Nothing outside this subpackage imports it.
"""
