"""Operators that prepare a text corpus for training language models.

Each module holds one operator over DataFrames of documents, web pages or
vectors; :mod:`martforge.llm.jobs` applies them to stored tables. Nothing else
in the package imports this subpackage.
"""
