"""functions of the shop reporting pipeline."""
