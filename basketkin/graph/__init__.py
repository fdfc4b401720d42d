"""Algorithms on the product graph built from affinity scores."""
