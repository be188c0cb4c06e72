"""Deterministic models fitted on the intensity time series."""


class ConvergenceError(RuntimeError):
    """Raised when a fit fails to converge, instead of returning a suboptimal result."""
