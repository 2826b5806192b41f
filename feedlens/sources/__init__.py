"""Readers for the landed tables and the operators that normalize them."""
