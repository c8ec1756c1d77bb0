"""Training data preparation for language models: filtering, deduplication, mixing and packing.

Document operators require the columns `doc_id` (an integer) and `text`. All other columns are
ignored or passed through, regardless of name. Nothing else in the library depends on this package.
"""
