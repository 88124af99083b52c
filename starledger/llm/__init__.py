"""Operators that turn raw documents, web pages and chats into training data for language models.

The rest of the library does not depend on this package. Every operator takes DataFrames, reads only
the columns listed in its docstring, treats null text as empty, and returns no rows for empty input.
"""
