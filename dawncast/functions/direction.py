"""Convert prices and probabilities to direction predictions. Ties count as a fall throughout."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from dawncast.functions.numeric import sigmoid

UP, DOWN = "UP", "DOWN"


def predicts_rise(probability: Column) -> Column:
    """Return true if the probability of a rise exceeds 0.5."""
    return probability > 0.5


def direction_label(is_up: Column) -> Column:
    """Map a boolean to ``UP`` or ``DOWN``, preserving nulls."""
    return when(is_up, UP).when(~is_up, DOWN)


def sign_label(value: Column) -> Column:
    """Map positive values to ``UP`` and negative values to ``DOWN``. Chain ``otherwise`` to label ties."""
    return when(value > 0, UP).when(value < 0, DOWN)


def probability_confidence(probability: Column) -> Column:
    """Return the probability's distance from 0.5, scaled to [0, 1]."""
    return F.abs(probability - 0.5) * 2


def return_to_probability(expected_return: Column) -> Column:
    """Convert an expected return to a pseudo-probability of a rise, treating 1% as one unit of log-odds."""
    return sigmoid(100 * expected_return)
