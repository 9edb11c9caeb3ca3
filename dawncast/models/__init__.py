"""Model training and scoring. Spark partitions, shuffles and aggregates; NumPy processes one bounded batch at a time."""


class InvalidModelError(ValueError):
    """Raised when a stored model is missing or incompatible with the features."""
