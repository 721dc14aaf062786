"""Loading, validation, data cuts and monitoring for the tabulation domains."""
