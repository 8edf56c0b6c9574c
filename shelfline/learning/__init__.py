"""Models trained on the product table. Each model is represented as a table and applied with joins."""
