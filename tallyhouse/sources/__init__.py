"""Input table readers and durable storage for job results."""
