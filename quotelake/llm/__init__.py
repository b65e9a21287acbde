"""Text preprocessing for language model training: reading, scoring, deduplication and packing.

Nothing else in the library depends on this package. Its operators take *documents*: a DataFrame
with an integer `doc_id` and a `text` column. Both are nullable, duplicate rows are allowed, and
additional columns may have any name.
"""
