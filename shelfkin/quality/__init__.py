"""Data quality audits of the source tables."""
