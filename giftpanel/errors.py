"""Exception types that callers may want to handle separately."""


class DataError(ValueError):
    """The input is invalid, so retrying will not help."""


class MissingColumnsError(DataError):
    """An input is missing a required column or header."""


class SchemaMismatchError(DataError):
    """Column types do not match the target table's schema."""


class EmptyTableError(DataError):
    """A table that must contain rows is empty."""


class InputChangedError(DataError):
    """Data that a stream already ingested is no longer in its source, and streams cannot retract rows."""


class NotPublishedError(DataError):
    """The requested table has not been published by a refresh yet."""


class ConcurrentRunError(RuntimeError):
    """Another run is working on the same table."""
