"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; embeddings are rows with an integer
``vec_id`` and an ``embedding``. All operators follow these conventions:

- Null text is treated as an empty string, and long texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of name or content. A column added by an operator
  replaces any input column of the same name.
- Intermediate results are checkpointed in ``spark.checkpoint.dir`` to survive executor loss.
"""
