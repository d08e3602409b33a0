"""Exceptions that callers are expected to handle."""


class DwellrankError(Exception):
    """Base class for all dwellrank exceptions."""


class EmptyInputError(DwellrankError):
    """Raised when a job has no input data and aborts before modifying its outputs."""


class MissingColumnsError(DwellrankError):
    """Raised when a source table is missing a required column."""


class UnusableModelError(DwellrankError):
    """A model path holds no finished model, or one whose files are incomplete."""


class NotConvergedError(DwellrankError):
    """Raised when a solver stops before converging to an optimal solution."""


class TableLayoutError(DwellrankError):
    """Raised when an existing table cannot be atomically replaced because its layout or format differs."""


class IncompletePublicationError(DwellrankError):
    """Raised when a path contains no published lists or some of their files are missing."""


class NoSharedFolderError(DwellrankError):
    """Raised when a cluster session has no shared directory configured for intermediate tables."""
