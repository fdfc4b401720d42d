"""Text preprocessing for LLM training: scoring, filtering, deduplication, mixing and encoding.

Operators take and return DataFrames. Unless documented otherwise:

- They read only their documented columns, so extra columns never collide with internal ones.
- Null text is treated as an empty string, and text is never truncated.
- Each input row produces its own result, including duplicate rows and rows with a null ID.
- Empty input produces an empty result with the usual schema.
"""
