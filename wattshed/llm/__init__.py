"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Input text is not truncated.
- A document is identified by its id and text together. Rows that match on both are the same document;
  a matching or null id alone does not make them duplicates.
- Other columns never affect a result, regardless of their names. Reporting operators drop them, and
  operators that filter or transform documents pass them through.
- Empty input produces an empty result with the usual schema.

No code outside this package imports it.
"""
