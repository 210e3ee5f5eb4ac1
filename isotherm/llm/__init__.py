"""Operators that prepare text corpora for language-model training.

Operators on single documents take a DataFrame with at least the columns they name (mostly
``doc_id`` and ``text``) and return the input row as one struct column, ``document``, beside their
own result columns. Extra input columns therefore never clash with result columns and stay available
as ``document.<name>``. Searches, mining and packing return rows of their own, which name ids.
"""
