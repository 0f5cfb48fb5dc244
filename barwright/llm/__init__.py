"""Text preprocessing for LLM training: deduplication, scoring, mixing, packing and archives.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column.
Unless documented otherwise:

- Each row is a separate document, including duplicate rows and rows with duplicate IDs.
- Null text is treated as an empty string, and null IDs sort last.
- Whitespace is U+0020 and U+0009 to U+000D. A word is a run of non-whitespace characters.
- Other columns are passed through. A result column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
