"""Contract checks for landed topic rows.

A row is valid when every payload field is present. Nothing else is
checked: empty strings, refunds, unknown devices and odd spacing are valid
and kept exactly as stored. The reason names the first missing field in
the record's field order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.contracts import TopicContract


def reject_reason(contract: TopicContract) -> Column:
    """``'missing:<field>'`` for the first null payload field, else null."""
    reason = F.lit(None).cast("string")
    for name in reversed(contract.field_names):
        reason = F.when(F.col(name).isNull(), F.lit(f"missing:{name}")).otherwise(reason)
    return reason


def is_valid(contract: TopicContract) -> Column:
    """True when no payload field is null."""
    cond = F.lit(True)
    for name in contract.field_names:
        cond = cond & F.col(name).isNotNull()
    return cond


def only_valid(df: DataFrame, contract: TopicContract) -> DataFrame:
    """Rows that satisfy the contract; a plain filter Catalyst pushes to the scan."""
    return df.where(is_valid(contract))


def with_reject_reason(df: DataFrame, contract: TopicContract) -> DataFrame:
    """Every row, tagged with its rejection reason (null when valid)."""
    return df.withColumn("reject_reason", reject_reason(contract))


def split_valid(df: DataFrame, contract: TopicContract) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reject_reason``)."""
    tagged = with_reject_reason(df, contract)
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return valid, rejected


class ContractViolation(ValueError):
    """Rows failed their contract and the caller asked to stop."""


def require_valid(df: DataFrame, contract: TopicContract) -> DataFrame:
    """Fail fast: raise if any row misses a payload field, else return ``df``.

    Runs one aggregate over the rows (reasons and their counts, a handful
    of rows) instead of quarantining; for jobs that must not continue on
    bad input.
    """
    bad = (
        df.where(~is_valid(contract))
        .groupBy(reject_reason(contract).alias("reason"))
        .count()
        .orderBy("reason")
        .collect()
    )
    if bad:
        summary = ", ".join(f"{r['reason']} x{r['count']}" for r in bad)
        raise ContractViolation(f"{contract.name}: {summary}")
    return df
