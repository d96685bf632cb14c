"""Custom exceptions raised by the jobs."""


class SchemaMismatchError(ValueError):
    """Raised when a table does not have the columns and types a job requires."""


class DataCheckError(RuntimeError):
    """Raised when a job's output fails a data quality check."""


class InputChangedError(RuntimeError):
    """Raised when the input is incompatible with the state stored by a previous run."""
