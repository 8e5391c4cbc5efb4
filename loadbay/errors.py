"""Exceptions that fail a job. Invalid input files are quarantined instead of raising."""


class LoadbayError(Exception):
    """Base class of all errors raised by this package."""


class SchemaMismatchError(LoadbayError):
    """The source schema is incompatible with the target schema."""


class RowCountMismatchError(LoadbayError):
    """The target row count differs from the number of rows written."""


class EmptyInputError(LoadbayError):
    """A job configured to fail on empty input found no data."""


class QueryFailedError(LoadbayError):
    """A user-supplied query failed."""
