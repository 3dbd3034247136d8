"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row produces one output row, including duplicate rows and rows with a null id;
- empty input produces an empty result with the usual schema;
- other columns never affect the result, regardless of their names. Reports omit them, and filters pass them through.
"""
