"""Operators for preparing text corpora: personal data, duplicates, language, scoring, archives and mixing."""
