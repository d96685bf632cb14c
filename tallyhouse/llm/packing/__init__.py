"""Packing tokenized documents into training sequences of a fixed length."""
