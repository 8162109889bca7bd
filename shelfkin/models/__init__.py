"""Models trained on purchases and product descriptions."""
