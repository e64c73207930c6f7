"""Market basket analysis and buyer similarity."""
