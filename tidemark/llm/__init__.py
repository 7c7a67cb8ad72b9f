"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization and archives.

Document operators take a DataFrame with an integer `doc_id` column and a `text` column. Unless
documented otherwise, they follow these conventions:

- A word is a sequence of characters other than ASCII whitespace. Texts are always processed in full.
- Tasks process text in blocks of a few megabytes. A longer text gets its own block and needs about 30x its size
  in task memory (60x for alignment). Task memory and Spark's 2 GiB maximum value size are the only limits.
- Null text is treated as empty. A null ID is processed like any other ID and sorts first.
- Each input row produces one output row, so empty input produces empty output.
- Rows with the same ID and text are duplicates of one document: they count once and get the same result.
  Rows with the same ID but different text are distinct documents.
- Other columns are never read. When they are passed through, an output column overwrites any input column
  with the same name. Column names starting with an underscore are reserved, and such columns may be dropped.
"""
