"""Custom exceptions raised by the library."""


class InvalidRequest(ValueError):
    """The extract arguments are invalid. Raised before anything is written."""


class UnknownStation(InvalidRequest):
    """The station name does not match any catalog label."""


class AmbiguousStation(InvalidRequest):
    """The station name matches multiple catalog labels."""


class VerificationFailed(RuntimeError):
    """Stored data does not match its source or its ledger."""


class NotConverged(RuntimeError):
    """Model fitting did not converge within the maximum number of iterations."""
