"""Full warehouse refresh from a single entry point."""
