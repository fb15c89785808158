"""Ad-hoc questions over the bird-strike incident table.

Positional questions (`the 145th row`) order by `id` so that the answer is
repeatable; group questions break ties on the group key, NULL first. Text is
compared case-insensitively where the question says so, via `lower` and
`ilike`, never through a Python function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import days_elapsed, non_blank, round_half_up, speed_category
from salesmart.operators.ranking import nth_distinct, row_at, top_k


def state_at_row(strikes: DataFrame, position: int = 145) -> DataFrame:
    """The state of the incident at a position in id order (1-based)."""
    return row_at(strikes.select("id", "state"), [F.col("id").asc()], position)


def latest_flight_date(strikes: DataFrame) -> DataFrame:
    """The most recent incident date."""
    return strikes.agg(F.max("flight_date").alias("flight_date"))


def nth_highest_cost(strikes: DataFrame, n: int = 50) -> DataFrame:
    """The n-th highest distinct damage cost; repeated costs count once."""
    return nth_distinct(strikes, "cost", n, descending=True)


def nth_non_blank_state(strikes: DataFrame, n: int = 2) -> DataFrame:
    """The n-th incident in id order whose state and bird size are both filled."""
    filled = strikes.where(non_blank("state") & non_blank("bird_size")).select("id", "state")
    return row_at(filled, [F.col("id").asc()], n)


def week52_days_elapsed(strikes: DataFrame, state: str = "Colorado", as_of: dt.date | str | None = None,
                        week: int = 52) -> DataFrame:
    """Days since each incident of a state (any case) that fell in a given ISO week."""
    kept = strikes.where((F.lower("state") == state.lower()) & (F.weekofyear("flight_date") == week))
    return kept.select("id", "flight_date", days_elapsed("flight_date", as_of).cast("int").alias("days_elapsed"))


def speed_category_listing(strikes: DataFrame, limit: int = 100) -> DataFrame:
    """Every incident with its speed category, sorted by category then id."""
    return strikes.select(
        "id", "aircraft", "airline", "cost", "speed", speed_category("speed", limit).alias("speed_category"),
    ).orderBy("speed_category", "id")


def distinct_aircraft(strikes: DataFrame) -> DataFrame:
    """Number of distinct aircraft types ignoring case; the empty string counts."""
    return strikes.agg(F.count_distinct(F.lower("aircraft")).alias("aircraft_types"))


def min_speed_like(strikes: DataFrame, pattern: str = "h%") -> DataFrame:
    """Lowest known speed of aircraft matching a case-insensitive LIKE pattern."""
    kept = strikes.where(F.col("aircraft").ilike(pattern) & F.col("speed").isNotNull())
    return kept.agg(F.min("speed").alias("min_speed"))


def rarest_phase(strikes: DataFrame) -> DataFrame:
    """The flight phase with the fewest incidents; ties to the phase sorting first, NULL first."""
    counts = strikes.groupBy("phase_of_flight").agg(F.count("id").alias("no_incidents"))
    return top_k(counts, [F.col("no_incidents").asc(), F.col("phase_of_flight").asc_nulls_first()], 1)


def top_phase_avg_cost(strikes: DataFrame) -> DataFrame:
    """The phase with the highest average cost rounded half away from zero to whole units."""
    avg = strikes.where(F.col("cost").isNotNull()).groupBy("phase_of_flight").agg(
        round_half_up(F.sum("cost").cast("decimal(20,0)") / F.count("cost"), 0).cast("long").alias("avg_cost"))
    return top_k(avg, [F.col("avg_cost").desc(), F.col("phase_of_flight").asc_nulls_first()], 1)


def fastest_short_state(strikes: DataFrame, below: int = 5) -> DataFrame:
    """Among states with 1 to below-1 characters, the one with the highest average speed."""
    kept = strikes.where(F.length("state").between(1, below - 1) & F.col("speed").isNotNull())
    avg = kept.groupBy("state").agg(F.avg("speed").alias("avg_speed"))
    return top_k(avg, [F.col("avg_speed").desc(), F.col("state").asc()], 1)


def phase_profile(strikes: DataFrame) -> DataFrame:
    """Per flight phase: incidents, distinct aircraft, cost range and mean, and share of all incidents."""
    total = strikes.agg(F.count(F.lit(1))).scalar()
    g = strikes.groupBy("phase_of_flight").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct(F.lower("aircraft")).alias("aircraft_types"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        F.avg("cost").alias("avg_cost"),
    )
    return g.withColumn("share_pct", (F.col("incidents") * 100).cast("double") / total)
