"""plans of the shop reporting pipeline."""
