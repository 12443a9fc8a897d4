"""Operators that turn a document corpus into language-model training data.

Each module holds one operator with its own interface; ``queries`` applies
them to the ``documents``, ``benchmark`` and ``pages`` tables.
"""
