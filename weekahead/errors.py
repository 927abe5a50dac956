"""Exceptions for job failures caused by input data or configuration rather than bugs."""


class WeekaheadError(Exception):
    """Base class for user-facing errors whose message explains what to fix."""


class MissingDataError(WeekaheadError):
    """The input is missing rows that the job requires."""


class HeaderMismatchError(WeekaheadError):
    """A CSV header does not match the table's schema."""


class SetupError(WeekaheadError):
    """A required session setting is missing, or an output path cannot be used."""


class MissingColumnError(WeekaheadError):
    """A Parquet table is missing a required column."""


class ConvergenceError(WeekaheadError):
    """A model did not converge within the maximum number of iterations."""
