"""Exceptions for expected errors that callers can handle. The CLI maps them to exit status 1."""


class TallyhouseError(Exception):
    """Base class for all expected errors."""


class ParameterError(TallyhouseError, ValueError):
    """An argument or session setting is invalid for the operation."""


class DataError(TallyhouseError, ValueError):
    """The requested result cannot be computed from the input, or a bad record was found in strict mode."""


class CheckError(TallyhouseError):
    """A result failed reconciliation against a control total, a reload or an independent recomputation."""
