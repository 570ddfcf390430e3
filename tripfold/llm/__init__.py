"""Operators for preparing language-model training data from text tables.

Each module holds one operator with a general interface and, below it, the
job that applies it with production parameters to a folder of tables.
"""
