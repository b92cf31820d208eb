"""Preparation of text corpora for language-model training.

Operators take a table of documents with a ``text`` column and return a table;
``queries`` applies each of them to the ``documents`` table of a folder.
"""
