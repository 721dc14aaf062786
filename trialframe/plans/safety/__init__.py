"""Adverse event summaries, comparisons, listings and verbatim term analysis."""
