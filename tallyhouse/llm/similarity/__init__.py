"""Clustering of exact-duplicate and near-duplicate documents."""
