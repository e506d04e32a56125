"""Operators that prepare text corpora for language-model training.

A *document* is a row with an integer ``doc_id`` and a ``text``. Operators read only their documented columns, so
extra columns can have any name. Unless an operator documents otherwise, null text is treated as empty, duplicate
input rows produce duplicate output rows, and empty input produces empty output.
"""
