"""The keyed staff table: declared NOT NULL, length and primary-key rules, checked before writing.

Parquet tables accept NULLs despite `NOT NULL` and have no primary key, so
the rules are evaluated as DataFrame columns first. Each row gets the first
rule it breaks; accepted rows go to the main table and rejected rows, with
their reason, to a quarantine table. The duplicate-key test is a count per
key over the rows that passed the other rules, a partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root
from salesmart.sources.sinks import overwrite_table

NAME_LIMIT = 255
REASONS = ("null_id", "null_name", "name_too_long", "duplicate_id")


def classify_rows(roster: DataFrame, key: str = "id", name: str = "emplyee_name",
                  limit: int = NAME_LIMIT) -> DataFrame:
    """Every roster row with `reason`, the first failed check, or NULL when it passes."""
    basic = (
        F.when(F.col(key).isNull(), F.lit("null_id"))
        .when(F.col(name).isNull(), F.lit("null_name"))
        .when(F.char_length(name) > limit, F.lit("name_too_long"))
    )
    checked = roster.withColumn("reason", basic)
    holders = checked.where(F.col("reason").isNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_holders"))
    valid = checked.where(F.col("reason").isNull()).drop("reason").join(holders, key).withColumn(
        "reason", F.when(F.col("_holders") > 1, F.lit("duplicate_id")))
    return valid.select(*roster.columns, "reason").unionByName(checked.where(F.col("reason").isNotNull()))


def key_violations(roster: DataFrame) -> DataFrame:
    """Rows that break a rule, with the reason."""
    return classify_rows(roster).where(F.col("reason").isNotNull()).select("row_no", "id", "reason")


def accepted_rows(roster: DataFrame) -> DataFrame:
    return classify_rows(roster).where(F.col("reason").isNull()).select("id", "emplyee_name")


@dataclass(frozen=True)
class ValidatedWrite:
    accepted: DataFrame
    quarantine: DataFrame


def write_keyed_table(roster: DataFrame, table: str = "employee", quarantine_table: str = "employee_quarantine",
                      location: str | None = None, quarantine_location: str | None = None) -> ValidatedWrite:
    """Write accepted rows to the keyed table and rejected rows to the quarantine.

    The classification is materialised once (checkpointed to the shared
    checkpoint folder) so both writes see the same verdicts; the main table is
    written only after the classification succeeded, so a failure never
    leaves a partial main table.
    """
    checkpoint_root(roster.sparkSession)
    verdicts = classify_rows(roster).checkpoint(eager=True)
    quarantine = overwrite_table(
        verdicts.where(F.col("reason").isNotNull()).select("row_no", "id", "emplyee_name", "reason"),
        quarantine_table, quarantine_location)
    accepted = overwrite_table(verdicts.where(F.col("reason").isNull()).select("id", "emplyee_name"),
                               table, location)
    return ValidatedWrite(accepted, quarantine)
