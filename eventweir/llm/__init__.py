"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- Each row is evaluated on its own full text, even when rows are duplicates or share a ``doc_id``.
- Null text is treated as empty, and a null ``doc_id`` is passed through.
- Other columns are ignored regardless of name. A column added by an operator replaces any column of the same name.
- Empty input produces empty output.

Words and n-grams are compared by 64-bit hashes; lines and entire n-gram sets by 128-bit hashes.
"""
