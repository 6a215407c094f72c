"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and, at its end, the job that runs it over the ``documents`` table.
"""
