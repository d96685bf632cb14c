"""Jobs that load raw trips into typed tables and quarantine invalid records."""
