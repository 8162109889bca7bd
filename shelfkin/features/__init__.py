"""Feature tables keyed by member and product-assortment pair, and the ratings derived from them."""
