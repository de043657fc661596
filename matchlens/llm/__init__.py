"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame or Column functions with its own
parameters; ``jobs`` applies them to the corpus tables of a folder. Nothing
outside this package imports it.
"""
