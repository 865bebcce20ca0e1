"""operators of the shop reporting pipeline."""
