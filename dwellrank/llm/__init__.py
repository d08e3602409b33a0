"""Operators that prepare a text corpus for language model training. The rest of the library does not import them.

A *document* is a row with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- IDs may be null or duplicated, and entire rows may be duplicated. Reports have one row per input row.
- Other columns are never read, regardless of name. Reports omit them; filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
