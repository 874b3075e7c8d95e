"""E-commerce analytics implemented as DataFrame transformations."""
