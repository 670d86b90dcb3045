"""Operators that turn a table of documents into language-model training data.

Each module holds one operator with its general interface and the query that
applies it to a whole ``documents`` table.  Nothing outside this package
imports it.
"""
