"""Column builders shared by the operators: parsing, keys, text and rounding."""
