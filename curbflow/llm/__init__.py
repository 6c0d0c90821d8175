"""Text preprocessing for LLM training: extraction, filtering, dedup, mixing and sharding."""
