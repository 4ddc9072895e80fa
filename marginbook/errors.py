"""Errors that callers are expected to handle."""


class MarginbookError(Exception):
    """Base class for errors raised by this library."""


class MissingInputError(MarginbookError, FileNotFoundError):
    """A required table, snapshot or publication does not exist."""


class RetiredReleaseError(MissingInputError):
    """The requested release has been retired by retention cleanup."""


class MissingColumnsError(MarginbookError, ValueError):
    """An input is missing required columns."""


class UnknownChoiceError(MarginbookError, ValueError):
    """The requested view, line, period or metric does not exist."""


class ConcurrentWriteError(MarginbookError, RuntimeError):
    """Another job published to the same folder first."""


class PartialPublicationError(MarginbookError, ValueError):
    """A job would replace a publication with one that is missing some of its tables."""


class IncompatibleStateError(MarginbookError, ValueError):
    """A job cannot resume from the existing tables in its folder."""


class SettingsError(MarginbookError, ValueError):
    """A settings file is unreadable or contains an invalid setting."""
