"""Operators that prepare a text corpus for training a language model.

Each operator's docstring lists its required input columns, usually `doc_id` and `text`.
Extra columns never affect the result, regardless of their names.
"""
