"""Data preparation for LLM training: filtering, deduplication, search, tokenisation and sharding.

Nothing else in the library depends on this package. Its operators follow three rules. Columns an operator does not use
are passed through or ignored, regardless of their names. Output columns overwrite input columns of the same name.
Texts are always processed in full, so task memory scales with the longest text.
"""
