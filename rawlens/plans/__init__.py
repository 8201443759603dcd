"""Whole jobs composed from the operators: reports, loads and named queries."""
