"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; :mod:`aidlake.llm.jobs` applies
them to the tables of a data folder.
"""
