"""Operators that turn a raw text corpus into training data: filters, deduplication, mixing and tokenization.

Nothing else in the library imports this package. Its operators share these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as the replacement character.
- An operator that adds columns preserves all input rows, including duplicates, and all other columns. An input
  column with the same name as an output column is overwritten.
- Empty input produces empty output.
"""
