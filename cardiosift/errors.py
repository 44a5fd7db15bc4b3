"""User-facing exceptions with actionable error messages."""


class InputError(ValueError):
    """The input is invalid: a column, a class, a file or a saved model is missing."""


class SetupError(RuntimeError):
    """The Spark session is missing a required configuration setting."""


class ConvergenceError(RuntimeError):
    """An iterative fit reached its iteration limit without converging to its tolerance."""
