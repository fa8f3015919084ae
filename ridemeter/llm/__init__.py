"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is always processed in full;
- empty input produces an empty result with the same output schema;
- duplicate rows and rows with a null ``doc_id`` each produce their own output row;
- an output column replaces an input column of the same name, and other columns pass through.

The rest of the library doesn't depend on this package.
"""
