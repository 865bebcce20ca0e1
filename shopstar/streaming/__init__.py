"""streaming of the shop reporting pipeline."""
