"""Exception types that callers can handle individually."""


class ForgepulseError(Exception):
    """Base class for all forgepulse exceptions."""


class MissingSourceError(ForgepulseError, FileNotFoundError):
    """The raw input directory does not exist."""


class MissingTableError(ForgepulseError, FileNotFoundError):
    """No data exists at the table location."""


class UnfinishedTableError(ForgepulseError, OSError):
    """The table location contains only partial output from an incomplete write."""


class StaleTableError(ForgepulseError, OSError):
    """The source events have changed since the derived table was built."""


class SchemaConflictError(ForgepulseError, TypeError):
    """A table's files have conflicting types for a field, so only this library can read them."""


class WriteConflictError(ForgepulseError, OSError):
    """Another writer owns the table or modified it concurrently."""


class MissingColumnError(ForgepulseError, ValueError):
    """The requested column does not exist in the table."""


class UnknownReportError(ForgepulseError, ValueError):
    """No report in the catalogue has the requested title."""


class NotConvergedError(ForgepulseError, ArithmeticError):
    """Model fitting did not converge to the required tolerance."""
