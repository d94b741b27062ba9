"""Preparing text for training language models.

Operators over large tables of documents, web pages and conversations:
quality and toxicity scoring, near-duplicate and substring removal, benchmark
decontamination, tokenising, web archives, sharding and chat formatting. Each
module holds one operator with its own general interface; ``jobs`` applies
them to a data folder's tables. The operators use the rest of the library for
shared helpers only, and nothing outside this package depends on them.
"""
