"""Operators that prepare a text corpus for training language models.

They take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Reports have one row per input row. Null and duplicate ids are passed through.
- Filters preserve all input columns. Other operators ignore the columns they do not use.
  Input column names cannot collide with internal columns.
- Empty input produces an empty result.

Nothing else in the library imports this package.
"""
