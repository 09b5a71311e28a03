"""Prepare a text corpus for language model training.

Each module implements one operator as DataFrame functions. ``methods`` holds the algorithms that
run in tasks, ``common`` holds shared utilities, and ``queries`` applies each operator to a folder
of tables.

A documents table has an integer ``doc_id`` and a ``text`` column. Unless an operator says
otherwise, words are delimited by ASCII whitespace and null text is treated as empty. Other columns
never affect a result, regardless of their names. Operators that return whole rows pass them
through, unless an output column of the same name replaces them. Words and shingles are compared by
their 64-bit hashes.

Executors need ``numpy``, ``pandas``, ``pyarrow`` and ``xxhash``, plus ``tokenizers`` to write token
files. Nothing else in the library depends on this package.
"""
