"""Algorithms on entity similarity graphs."""
