"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Operators require a ``text`` column and, where results are joined back, an integer ``doc_id``.
Null text is treated as empty, duplicate rows are counted separately, and empty input produces empty
output. A column added by an operator overwrites any input column of the same name; other columns,
regardless of name, are passed through or ignored as described in the operator's docstring.
"""
