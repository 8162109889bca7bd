"""Jaccard distances between members, stores and products, and the analyses built on them."""
