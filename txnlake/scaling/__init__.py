"""Skew-resistant building blocks for data where one key holds a large share of the rows."""
