"""Column-level helpers shared by the operators: JSON access, text, addresses, severity."""
