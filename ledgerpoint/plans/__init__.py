"""End-to-end reports and mining jobs composed from the operators."""
