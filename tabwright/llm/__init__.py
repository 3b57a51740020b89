"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions:

- Null text is treated as an empty string.
- Operators that return one row per input row preserve all input columns, except that output
  columns overwrite input columns of the same name.
- IDs are integers and may be null or duplicated. Rows with a null ID sort last.
- Intermediate tables are written to shared storage, so losing an executor reruns only its tasks.
"""
