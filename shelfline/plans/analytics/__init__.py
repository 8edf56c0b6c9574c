"""Catalogue analytics jobs over the product and offer tables."""
