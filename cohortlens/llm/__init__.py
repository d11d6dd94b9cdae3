"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to the standard
tables of a corpus folder. The rest of the library does not depend on this package.
"""
