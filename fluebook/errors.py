"""Exceptions that abort a job."""


class InputError(Exception):
    """Raised when an input is missing or lacks required columns."""


class CheckFailed(Exception):
    """Raised when data fails a quality check and must not be published."""
