"""Prepare a text corpus for training language models: filter, deduplicate, score, mix and tokenize it.

*Documents* are DataFrames with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

* It returns one row per input row, including duplicates and null IDs. Empty input produces empty output.
* Null text is treated as empty. Each text is processed in full, using memory proportional to its length.
* Extra columns pass through. An input column with the same name as an output column is overwritten.

Nothing else in the library depends on this package.
"""
