"""Operators that turn crawled text into training data: scanning, filtering, deduplicating, sharding and packing."""
