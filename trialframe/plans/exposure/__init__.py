"""Dosing records, and adverse events seen against them."""
