"""Models for imputing missing survey values and clustering municipalities."""
