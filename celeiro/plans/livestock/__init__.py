"""Yearly livestock statistics per municipality: herd sizes, animal products and their value."""
