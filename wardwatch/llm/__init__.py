"""Corpus preparation for language model training: scanning, deduplication, decontamination, sharding and tokenization.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follows this contract:

- Each input row produces one output row, unless the operator is a filter. Empty input produces an empty result.
- Null text is treated as an empty string. Text is never truncated, and task memory scales with the task's longest document.
- Other columns pass through unchanged, including nulls. An output column overwrites an input column of the same name.
- Null and duplicate IDs are allowed. Operators that compare documents describe how they handle them.
"""
