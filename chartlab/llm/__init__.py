"""Text corpus preprocessing for language-model training: scoring, filtering, dedup and packing."""
