"""Exceptions that callers may want to handle."""


class MalformedValueError(ValueError):
    """Raised when a strict load encounters an unparseable timestamp or value."""


class LoadError(FileNotFoundError):
    """Raised when required input files are missing or unreadable."""


class ModelMismatchError(ValueError):
    """Raised when a saved model is incompatible with the inputs it is applied to."""
