"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames and the ready-made job that runs
it on a dataset folder.  Nothing else in the library imports this subpackage.
"""
