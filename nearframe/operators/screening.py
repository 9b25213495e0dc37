"""Split input into accepted rows and rejected rows with a rejection reason."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Rejected rows keep all their columns and add a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def screen(rows: DataFrame, reason: Column, number: str) -> ValidationResult:
    """Reject rows with a non-null ``reason``.

    Rejected rows are deduplicated on the ``number`` column, so redeliveries are reported once.
    """
    validated = rows.withColumn("reason", reason)
    return ValidationResult(
        accepted=validated.filter("reason IS NULL").drop("reason"),
        rejected=validated.filter("reason IS NOT NULL").dropDuplicates([number]),
    )
