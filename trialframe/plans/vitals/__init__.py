"""Vital-sign analyses: per-reading derivations, per-visit summaries and treatment effects."""
