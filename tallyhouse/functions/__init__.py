"""Column expressions. Nothing in this package performs I/O or triggers a Spark job."""
