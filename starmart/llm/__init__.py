"""Operators for preparing language-model training data: mixing, filtering, extraction,
scanning, near-duplicate search and archives.  Nothing else in starmart imports this package."""
