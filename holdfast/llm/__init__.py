"""Operators that prepare a text corpus for language model training. The rest of holdfast does not depend on them.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text` column, and follows these rules:

- Null text is treated as an empty string. Text is never truncated.
- A null ID is treated like any other ID. Rows with the same ID and text are *duplicate rows*; each operator
  documents whether it deduplicates them or returns a result for each.
- Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
- Empty input produces an empty result.
"""
