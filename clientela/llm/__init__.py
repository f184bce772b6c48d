"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames of documents, pages or
conversations. ``queries`` applies them to the tables of a data folder.
"""
