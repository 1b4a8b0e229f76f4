"""Text corpus preprocessing for language model training.

Operators take and return DataFrames and fall into two categories. Row-level operators add columns: every input row
is returned exactly once, including duplicates and rows with null ids, other columns pass through, and a column with
the same name as an output is overwritten. Cross-row operators read only the specified columns and return a narrow
DataFrame with one row per input row. Empty input produces empty output.

Unless documented otherwise, null text is treated as empty and invalid UTF-8 as U+FFFD. A *word* is a sequence of
characters other than ASCII whitespace. Text is never truncated.
"""
