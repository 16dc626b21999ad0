"""Exceptions for errors that the caller can fix."""


class UsageError(ValueError):
    """Raised when a job receives an invalid or unsupported request. Nothing has been published."""
