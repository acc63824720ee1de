"""Exceptions raised when a warehouse load is rejected."""


class LoadError(Exception):
    """The load was rejected and the target table is unchanged."""

    status = "failed"


class BadArchiveError(LoadError):
    """An archive for the target month cannot be fully extracted."""

    status = "bad_archive"


class NoRowsForMonthError(LoadError):
    """Staging contains no rows for the target month."""

    status = "no_rows"


class NoValidDatesError(LoadError):
    """Staging contains no valid flight dates, so the date dimension cannot be built."""

    status = "no_rows"


class ConstraintViolationError(LoadError):
    """Rows violate a key, length or referential integrity constraint on the fact table."""


class ConcurrentWriteError(Exception):
    """Another job committed to a table after this job had opened it."""
