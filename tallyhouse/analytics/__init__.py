"""Analytics: exact and approximate reports on sales, customers and the order lifecycle."""
