"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with a bigint ``doc_id`` and a string ``text``, and share these conventions:

* Null text is treated as empty. Texts are never truncated, regardless of length.
* Other columns are ignored by reports and preserved by filters, regardless of their names.
* Empty input produces an empty result with the usual schema.
* Row-level operators process every row, including duplicates and rows with a null id.
* Operators that compare documents identify them by id, as described in
  :func:`tauline.llm.corpus.deduplicate_by_id`.

Nothing else in the library depends on this package.
"""
