"""Operators that prepare text, pages and embeddings as language-model training data.

Each module holds one operator as plain functions over DataFrames; ``queries``
applies them to the standard tables. Nothing outside this package imports it.
"""
