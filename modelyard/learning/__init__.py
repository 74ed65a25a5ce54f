"""Classifiers and clustering models trained on the catalog itself."""
