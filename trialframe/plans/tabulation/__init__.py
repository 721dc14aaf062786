"""Tabulation of raw disposition forms into the standard disposition (DS) domain."""
