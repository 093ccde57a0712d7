"""Operators that turn crawled pages and documents into language-model training data.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of one folder. Nothing outside this package imports it.
"""
