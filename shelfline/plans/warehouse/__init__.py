"""Jobs that load, merge and export the product tables."""
