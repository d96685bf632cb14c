"""Test inputs and pure-Python reference implementations of the jobs."""
