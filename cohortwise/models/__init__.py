"""Statistical models of the cohort. Spark aggregates the rows; only coefficients and small totals reach the driver.

Fitting triggers Spark jobs, so unlike most operators these functions are not lazy.
"""


class NotConvergedError(ValueError):
    """Raised when a fit reaches its iteration limit without converging, making its result unreliable."""
