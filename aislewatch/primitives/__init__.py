"""Ordering and range operations that stay parallel under key skew."""
