"""Exceptions raised by jobs before they modify any table."""


class DimensionError(Exception):
    """Base class for all exceptions defined by this library."""


class SpecError(DimensionError, ValueError):
    """A load spec is malformed or incompatible with the tables it references."""


class RunDateError(DimensionError, ValueError):
    """A run date is not a valid M/d/yyyy date."""


class TableExistsError(DimensionError):
    """The table to be created already exists."""


class TableMissingError(DimensionError):
    """A required table or backup does not exist."""


class CopyMismatchError(DimensionError):
    """A copied table does not match its source."""


class LoadRejectedError(DimensionError):
    """The load was rejected because it would corrupt the dimension."""
