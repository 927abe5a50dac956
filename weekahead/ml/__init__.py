"""Classifiers trained across all symbols, plus data splitting, feature selection and tuning."""
