"""Fingerprints whose Hamming distance reflects the edit distance of their texts."""
