"""Binary labels derived from post polarity: 0 negative, 2 neutral, 4 positive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEUTRAL = 2
POSITIVE = 4


def is_labelled(polarity_col: str = "polarity") -> Column:
    """Return whether a post has a non-neutral polarity."""
    return F.col(polarity_col) != NEUTRAL


def binary_label(polarity_col: str = "polarity") -> Column:
    """Map negative polarity to 0, positive to 1 and neutral to null. Out-of-range polarities can give other values."""
    return F.when(
        is_labelled(polarity_col), F.floor(F.col(polarity_col) / POSITIVE).cast("int")
    )


def is_usable(label_col: str = "label", content: str = "tweet") -> Column:
    """Return whether a row is valid for training or evaluation: its label is 0 or 1 and its content is not null."""
    return (
        F.col(label_col).isNotNull()
        & F.col(label_col).isin(0, 1)
        & F.col(content).isNotNull()
    )
