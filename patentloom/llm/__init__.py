"""LLM training data preparation: text extraction, filtering, deduplication and tokenisation."""
