"""Where data lives: CSV landing folders, stored tables, published data sets and the catalog."""
