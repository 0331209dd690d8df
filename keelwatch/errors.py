"""Exceptions for job failures caused by invalid or missing input rather than by a bug."""


class KeelwatchError(Exception):
    """Base class for all exceptions that this library raises intentionally."""


class MissingTableError(KeelwatchError):
    """A required extract or warehouse table does not exist."""


class SchemaDriftError(KeelwatchError):
    """A declared column is missing from an extract or has a different data type."""


class NamespaceConflictError(KeelwatchError):
    """A layer's name is already used by a namespace in another location."""


class InsufficientTrainingDataError(KeelwatchError):
    """The dataset has too few examples of one or both classes to split or train on."""


class UnusableModelError(KeelwatchError):
    """No saved model exists, or the scoring input is missing one of its features."""
