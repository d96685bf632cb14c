"""Generic DataFrame transformations, independent of the trip and subscription domains."""
