"""Operators for preparing language-model training data: token counts, encoding, language
identification, quality rules, deduplication, sharding, mixing, vector search and scoring."""
