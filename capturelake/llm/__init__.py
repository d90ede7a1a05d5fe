"""Operators that turn archived pages and standalone documents into training data for language models.

DataFrame operators read the ``doc_id`` and ``text`` columns, plus ``lang`` or ``source`` when grouping by them. Other
columns are ignored and may have any name; filters pass them through unchanged. Column-level operators take and return
a Column. All operators treat null text as empty, never truncate their input, and return an empty result for an empty
DataFrame.

A *word* is a run of characters other than ASCII whitespace. Nothing else in the library imports this package.
"""
