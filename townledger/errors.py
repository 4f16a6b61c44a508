"""Exceptions raised by townledger jobs."""


class TownLedgerError(Exception):
    """Base class for all townledger exceptions."""


class UnfitInputError(TownLedgerError):
    """The input would produce an incorrect or misleading result, so nothing is written."""


class MissingTableError(TownLedgerError):
    """A required table has not been written by the upstream stage."""


class DamagedFilesError(TownLedgerError):
    """Stored files no longer match what was published."""


class ConfigurationError(TownLedgerError):
    """A parameter or session setting is missing or invalid."""


class CommitConflictError(TownLedgerError):
    """A concurrent job modified the same period first, so the commit was rejected. It is safe to retry."""
