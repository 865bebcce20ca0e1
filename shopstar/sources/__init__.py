"""sources of the shop reporting pipeline."""
