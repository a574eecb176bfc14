"""Operators that prepare web text for language-model training, and the queries that run them."""
