"""Operators that turn a corpus of raw documents into training data for language models.

Each operator takes a DataFrame with a bigint ``doc_id`` and a string ``text``, and processes texts
in full. All operators follow these conventions:

- There is one output row per input row, so an empty input gives an empty result.
- Null text is treated as empty. Character-level operations replace invalid UTF-8 with U+FFFD.
- IDs may be duplicated or null. A document is identified by the combination of its ID and text.
- Other columns are passed through, unless an output column of the same name overwrites them.

The rest of the library doesn't depend on this package.
"""
