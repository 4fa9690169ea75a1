"""Text preprocessing for language-model training: filter, deduplicate, redact, tokenize and pack.

Operators take *documents*, a DataFrame with an integer ``doc_id`` and a string ``text``. Null text
is treated as empty, and empty input produces empty output. Texts are always loaded in full, so the
longest one must fit in a task's memory. Extra columns may have any name: an operator either drops
them or passes them through unchanged. Each operator documents its handling of null and duplicate
ids.

Nothing else in the library depends on this package.
"""
