"""Operators that transform a table of documents into training data for a language model.

A document is a row with ``doc_id`` and ``text`` columns. Operators read only the columns they
specify, so other columns may have any name. Null text is treated as empty, a null ``doc_id`` sorts
last, and empty input produces an empty result with the usual schema. The rest of newsmill does not
depend on this package.
"""
