"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
its docstring says otherwise:

- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the normal output schema.
- Each input row produces one output row, including duplicate rows and rows with a null `doc_id`.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
"""
