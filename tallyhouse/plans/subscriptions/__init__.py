"""Jobs that process the document store's dump, its change feed and their subscription records."""
