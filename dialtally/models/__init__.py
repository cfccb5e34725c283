"""Statistical models of sellers, products and customers."""
