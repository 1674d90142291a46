"""Chart position models and their evaluation metrics."""
