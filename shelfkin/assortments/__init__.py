"""Weekly store assortments and the sales attributed to them."""
