"""Operators that turn raw web text into training data for language models.

Each module holds one operator with an interface of its own; ``queries``
applies them to a folder of tables.  Nothing outside this package
depends on it.
"""
