"""Idempotent sinks that let a job retry after a failure without losing or duplicating rows."""


class WriteVerificationError(RuntimeError):
    """Raised when data read back from a sink does not match the data that was written."""
