"""Jobs that process the trip table's nightly change feed of revisions."""
