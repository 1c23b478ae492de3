"""Preparation of language-model training data on Spark: quality rules,
deduplication of documents, lines, substrings and vectors, tokenising,
packing, sharding and language-model scoring."""
