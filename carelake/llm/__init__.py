"""Prepare a text corpus for language-model training: filter, deduplicate, redact, tokenize, pack.

Unless its docstring says otherwise, each operator handles edge cases as follows:

- Null text is treated as an empty string. Text of any length is processed without truncation.
- An empty input produces an empty result with the usual schema.
- Extra input columns never affect the result. If they are passed through, an output column
  replaces any input column with the same name.

Nothing else in the library imports this package.
"""
