"""Skew-tolerant, domain-agnostic DataFrame operators."""
