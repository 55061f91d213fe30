"""Whole jobs and the named queries composed from the operators."""
