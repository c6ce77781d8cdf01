"""Text corpus preparation for training: filtering, deduplication, archives and tokenization."""
