"""Exceptions that abort a job with a user-facing message."""


class PlaylensError(Exception):
    """Base class for all playlens errors."""


class ParameterError(PlaylensError):
    """A job parameter has an invalid value."""


class SchemaError(PlaylensError):
    """An input column is missing or has the wrong type."""


class StorageError(PlaylensError):
    """A table, model or directory is missing, incomplete or unreadable."""


class TrainingError(PlaylensError):
    """No model can be fitted on the training data within the time limit."""
