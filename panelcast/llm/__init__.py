"""Operators that prepare text corpora for training language models. The rest of the library does not use them.

Unless an operator's docstring says otherwise, edge cases are handled as follows:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Ids are integers. Rows with a null id cannot be referenced in the output and are dropped. Rows that share an id are
  treated as versions of one document and deduplicated by keeping the longest text (``frames.deduplicate_by_id``).
- An empty input produces an empty result with the usual schema.
- Extra columns are ignored, regardless of their names. Filters pass them through unchanged, and an operator that adds
  a column overwrites any existing column of the same name.
"""
