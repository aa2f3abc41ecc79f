"""Statistics and models on top of the warehouse: prices, estimates and data repair."""
