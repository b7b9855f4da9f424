"""Text preprocessing for LLM training: cleaning, deduplication, tokenization, packing and sharding.

Document operators take a DataFrame with the columns `doc_id` (long) and `text`. Null text is treated
as empty, text is never truncated, and an empty input produces an empty result.
Extra columns never affect the result. Operators that add columns preserve the input columns, except
that an added column overwrites an existing one of the same name.

Nothing else in the library depends on this package.
"""
