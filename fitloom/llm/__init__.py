"""Text corpus preparation for language models: filter, deduplicate, mix, tokenize and pack.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and share these conventions:

* Null text is treated as empty, and long text is never truncated.
* A null ``doc_id`` is allowed and sorts last. Different texts with the same id are ordered by their hash.
* Additional input columns never collide with an operator's internal columns, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""
