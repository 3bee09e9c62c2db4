"""Column functions over paths and text, all built-in Spark expressions."""
