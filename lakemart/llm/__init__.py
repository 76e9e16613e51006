"""Operators that turn a web crawl into training data for language models.

Each module defines one operator, a function that takes DataFrames and returns a DataFrame. ``queries`` applies them
to the tables in a corpus directory. The rest of the library does not depend on this package.

Operators that add columns overwrite input columns of the same name and preserve all others.
"""
