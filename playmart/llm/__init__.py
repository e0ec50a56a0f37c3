"""Prepare a text corpus for LLM training: extraction, filtering, deduplication and tokenization.

Nothing else in the library imports this package. Its operators follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Row-wise operators preserve all rows, including duplicates, and all columns. An output column
  overwrites any input column of the same name.
- Operators that compare or sort rows read only the specified columns.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
  rerunning its tasks.
"""
