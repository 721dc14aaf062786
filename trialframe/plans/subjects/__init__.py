"""The subject-level analysis dataset, and analyses of subject populations, histories and outcomes."""
