"""Class-score expressions over ``ARRAY<DOUBLE>`` columns.

They are higher-order SQL functions evaluated in the JVM; the maximum of the
array is computed once and reused, so no expression runs per element twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(scores: Column) -> Column:
    """Zero-based index of the largest score, the first index on ties; null
    for null scores."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def softmax(scores: Column) -> Column:
    """Class probabilities ``exp(z - max) / sum(exp(z - max))``; very large
    scores do not overflow."""
    m = F.array_max(scores)
    shifted = F.transform(scores, lambda x: F.exp(x - m))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def log_sum_exp(scores: Column) -> Column:
    """``log(sum(exp(z)))`` computed without overflow."""
    m = F.array_max(scores)
    total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    return m + F.log(total)


def score_at(scores: Column, label: Column) -> Column:
    """``scores[label]``; a label outside the array's range fails the job."""
    out_of_range = (label < 0) | (label >= F.size(scores))
    return F.when(out_of_range, F.raise_error(F.format_string(
        "label %s outside the %s class scores", label.cast("string"), F.size(scores).cast("string")))
        .cast("double")).otherwise(F.get(scores, label))


def cross_entropy(logits: Column, label: Column) -> Column:
    """Per-row loss from raw class scores: ``log_sum_exp(z) - z[label]``."""
    return log_sum_exp(logits) - score_at(logits, label)
