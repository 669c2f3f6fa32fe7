"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame and processes texts in full. Unless its docstring says otherwise:

- null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD;
- each input row produces one output row, so duplicate rows and null ids are preserved;
- other columns pass through, but an output column overwrites any column with the same name;
- empty input produces an empty DataFrame with the usual output schema.
"""
