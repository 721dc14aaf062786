"""Domain-agnostic DataFrame operators, all of which handle skewed keys."""
