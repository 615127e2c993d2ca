"""Text preprocessing for language-model training: extraction, filtering, deduplication and tokenisation.

The operators take a DataFrame with a ``text`` column (``html`` for pages), plus ``doc_id`` where
documents are ordered or labelled. Unless an operator documents otherwise:

- it returns one row per input row, including duplicates, with its results as additional columns;
- a result column overwrites an input column of the same name, and all other columns pass through unchanged;
- null text is treated as empty, texts are never truncated, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
