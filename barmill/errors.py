"""Exceptions that callers can handle separately. Each is raised before any data is written."""


class BarmillError(Exception):
    """Base class for all errors raised by this package."""


class SettingsError(BarmillError, ValueError):
    """A setting or argument is missing or invalid."""


class MissingColumnError(BarmillError, ValueError):
    """A table is missing a column that the job was configured to read."""


class FormatError(BarmillError, ValueError):
    """The requested output format is not supported."""


class LedgerSchemaError(BarmillError, ValueError):
    """A stored ledger's header does not match the expected schema."""
