"""Operators that prepare a text corpus for training language models.

Nothing else in Larder imports this package. :mod:`larder.llm.jobs` applies each operator to a
directory of tables.
"""
