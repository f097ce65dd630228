"""Operators that prepare text for language-model training.

Each module holds one operator on plain DataFrames; ``queries`` applies them to
the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables of a data folder.
"""
