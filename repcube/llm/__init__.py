"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface over DataFrames
(``documents`` rows carry ``doc_id`` and ``text``; other columns pass through
or are ignored), and ``queries`` applies every operator to a folder of tables.
"""
