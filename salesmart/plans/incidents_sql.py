"""DuckDB SQL stating what the incident questions return, for comparison in tests."""

from __future__ import annotations

from salesmart.plans.warehouse_sql import half_up

STATE_AT_ROW_145_SQL = "SELECT id, state FROM bird_strikes ORDER BY id LIMIT 1 OFFSET 144"

LATEST_FLIGHT_DATE_SQL = "SELECT max(flight_date) AS flight_date FROM bird_strikes"

FIFTIETH_HIGHEST_COST_SQL = """SELECT cost FROM (SELECT DISTINCT cost FROM bird_strikes WHERE cost IS NOT NULL)
ORDER BY cost DESC LIMIT 1 OFFSET 49"""

SECOND_NON_BLANK_STATE_SQL = """SELECT id, state FROM bird_strikes
WHERE state IS NOT NULL AND state <> '' AND bird_size IS NOT NULL AND bird_size <> ''
ORDER BY id LIMIT 1 OFFSET 1"""

COLORADO_WEEK52_DAYS_ELAPSED_SQL = """SELECT id, flight_date,
  CAST(date_diff('day', flight_date, DATE '2022-01-01') AS INTEGER) AS days_elapsed
FROM bird_strikes WHERE lower(state) = 'colorado' AND week(flight_date) = 52"""

SPEED_CATEGORY_LISTING_SQL = """SELECT id, aircraft, airline, cost, speed,
  CASE WHEN speed < 100 OR speed IS NULL THEN 'LOW_SPEED' ELSE 'HIGH_SPEED' END AS speed_category
FROM bird_strikes ORDER BY speed_category, id"""

DISTINCT_AIRCRAFT_COUNT_SQL = "SELECT count(DISTINCT lower(aircraft)) AS aircraft_types FROM bird_strikes"

MIN_SPEED_H_AIRCRAFT_SQL = """SELECT min(speed) AS min_speed FROM bird_strikes
WHERE aircraft ILIKE 'h%' AND speed IS NOT NULL"""

RAREST_FLIGHT_PHASE_SQL = """SELECT phase_of_flight, count(id) AS no_incidents FROM bird_strikes
GROUP BY phase_of_flight ORDER BY no_incidents, phase_of_flight NULLS FIRST LIMIT 1"""

TOP_PHASE_AVG_COST_SQL = f"""SELECT phase_of_flight,
  CAST({half_up('CAST(sum(cost) AS HUGEINT)', 'CAST(count(cost) AS HUGEINT)')} AS BIGINT) AS avg_cost
FROM bird_strikes WHERE cost IS NOT NULL
GROUP BY phase_of_flight ORDER BY avg_cost DESC, phase_of_flight NULLS FIRST LIMIT 1"""

FASTEST_SHORT_STATE_SQL = """SELECT state, avg(speed) AS avg_speed FROM bird_strikes
WHERE length(state) BETWEEN 1 AND 4 AND speed IS NOT NULL
GROUP BY state ORDER BY avg_speed DESC, state LIMIT 1"""

INCIDENT_PHASE_PROFILE_SQL = """SELECT phase_of_flight, count(*) AS incidents,
  count(DISTINCT lower(aircraft)) AS aircraft_types, min(cost) AS min_cost, max(cost) AS max_cost,
  avg(cost) AS avg_cost, 100.0 * count(*) / (SELECT count(*) FROM bird_strikes) AS share_pct
FROM bird_strikes GROUP BY phase_of_flight"""
