"""Point-of-sale (POS) sales, for all customers and for members."""
