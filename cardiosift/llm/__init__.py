"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with a `text` column, plus an integer `doc_id` if they match rows to each other
or to labels. Unless documented otherwise, every operator follows these rules:

- It returns one row per input row, so duplicate rows get identical results and empty input gives empty output.
- Null text is treated as an empty string. Text is never truncated.
- Other columns pass through. An input column with the same name as an output column is overwritten.

Nothing else in the library depends on this package.
"""
