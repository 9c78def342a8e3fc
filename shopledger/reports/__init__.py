"""Reports on sales, products, customers, advertising and the call centre."""
