"""Exceptions that tell an operator what to fix before rerunning a job."""


class WearwatchError(Exception):
    """Base class for all errors raised explicitly by this library."""


class MissingInputError(WearwatchError, FileNotFoundError):
    """A required table, directory or model does not exist."""


class InvalidInputError(WearwatchError, ValueError):
    """An input exists, but its schema or content is invalid for the job."""


class SetupError(WearwatchError, RuntimeError):
    """The Spark session is missing a required configuration setting."""
