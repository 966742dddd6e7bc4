"""Operators for preparing language-model training text: classifiers, near duplicates, filters, mixing, sharding."""
