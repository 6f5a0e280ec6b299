"""Operators that prepare a text corpus for training a language model.

They take documents as a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, they handle edge cases the same way:

- Text is tokenised into words on ASCII whitespace. Null text is treated as an empty string.
- Texts are not chunked, so task memory scales with the longest text.
- Every input row produces a result, including duplicate rows and rows with a null id.
- Other columns are ignored, regardless of their names. Empty input produces empty output.

The URL filters and vector encoding operators take different tables and document their own rules.

Nothing else in the library depends on this package.
"""
