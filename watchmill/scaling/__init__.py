"""DataFrame utilities that keep the operators fast and reliable on large or skewed data."""
