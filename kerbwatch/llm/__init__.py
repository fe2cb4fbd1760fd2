"""Operators that prepare a text corpus for training a language model.

Most take ``docs``, a DataFrame with an integer ``doc_id`` and a ``text``. They read only those two
columns, so other columns may have any names. Nothing else in the library depends on this package.
"""
