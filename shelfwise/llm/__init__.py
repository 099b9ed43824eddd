"""Preparation of text and vector corpora for language-model training.

One module per operation; `queries` applies each to a folder of tables.
Nothing else in the library imports this package.
"""
