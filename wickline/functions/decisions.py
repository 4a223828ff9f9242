"""Decision rules and evaluation metrics for predicted take-profit probabilities.

A score exactly on the threshold is a paper signal, but neither opens a trade nor raises an alert.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASS_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15


def predicted_class(prob_col: str = "prob") -> Column:
    return (F.col(prob_col) >= CLASS_THRESHOLD).cast("int")


def paper_signal(prob_col: str, threshold: float) -> Column:
    return F.when(F.col(prob_col) >= threshold, "LONG").otherwise("NO_TRADE")


def is_confident(prob_col: str, threshold: Column | float) -> Column:
    """Check that the probability is in [0, 1] and strictly above the threshold."""
    return (F.col(prob_col) > threshold) & F.col(prob_col).between(0, 1)


def log_loss(prob: Column) -> Column:
    """Compute the per-row log loss from `label` and the predicted probability of class 1."""
    true_class_prob = F.when(F.col("label") == 1, prob).otherwise(1 - prob)
    return -F.log(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY)))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
