"""Operators that turn raw documents and conversations into training data for language models.

A document table has `doc_id` (bigint) and `text` columns. Unless documented otherwise:

- words are delimited by ASCII whitespace;
- null text is treated as empty, and text is never truncated;
- every input row produces a result, including duplicate rows and rows with null ids;
- other columns pass through, but output columns overwrite input columns of the same name;
- empty input produces an empty result with the normal output schema.
"""
