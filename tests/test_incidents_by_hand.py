"""Incident and retail questions on small tables whose answers were worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.plans import incidents as I
from salesmart.plans.retail import order_details

SCHEMA = ("id long, aircraft string, airline string, state string, flight_date date, cost long, speed int, "
          "phase_of_flight string, bird_size string")
ROWS = [
    (1, "Hawker", "A", "Colorado", dt.date(2020, 12, 31), 100, 50, "Climb", "Small"),
    (2, "HAWKER", "A", "colorado", dt.date(2021, 12, 31), 100, None, "Climb", ""),
    (3, "Boeing", None, "COLORADO", dt.date(2022, 1, 2), None, 300, None, "Large"),
    (4, None, "B", "Ohio", dt.date(2021, 12, 27), 40, 120, "Approach", None),
    (5, "", "B", "", dt.date(2021, 6, 1), 7, 20, "Approach", "Small"),
    (6, "helio", "C", "Utah", None, 7, 90, "Taxi", "Medium"),
    (7, "Airbus", "C", None, dt.date(2021, 6, 2), 8, 10, "Taxi", "Small"),
]


@pytest.fixture(scope="module")
def strikes(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3, "id")


def values(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def test_positions_count_in_id_order_and_may_lie_past_the_end(strikes):
    assert values(I.state_at_row(strikes, 3), "state") == [("COLORADO",)]
    assert values(I.state_at_row(strikes, 7), "state") == [(None,)]
    assert values(I.state_at_row(strikes), "state") == []


def test_equal_costs_share_a_rank(strikes):
    assert [values(I.nth_highest_cost(strikes, n), "cost") for n in (1, 2, 4, 5)] == [[(100,)], [(40,)], [(7,)], []]


def test_blank_texts_are_skipped(strikes):
    assert [values(I.nth_non_blank_state(strikes, n), "state") for n in (1, 2, 3, 4)] == [[("Colorado",)], [("COLORADO",)], [("Utah",)], []]


def test_week_52_may_end_in_january(strikes):
    found = I.week52_days_elapsed(strikes, as_of=dt.date(2022, 1, 10))
    assert sorted(values(found, "id", "days_elapsed")) == [(2, 10), (3, 8)]


def test_aircraft_are_compared_without_case(strikes):
    assert [tuple(r) for r in I.distinct_aircraft(strikes).collect()] == [(5,)]
    assert [tuple(r) for r in I.min_speed_like(strikes).collect()] == [(50,)]
    assert [tuple(r) for r in I.min_speed_like(strikes, "x%").collect()] == [(None,)]


def test_a_missing_phase_is_a_group_and_ties_go_to_the_first_name(strikes):
    assert values(I.rarest_phase(strikes), "phase_of_flight", "no_incidents") == [(None, 1)]
    assert values(I.rarest_phase(strikes.where("id != 3")), "phase_of_flight", "no_incidents") == [("Approach", 2)]


def test_average_costs_round_half_up(strikes):
    assert values(I.top_phase_avg_cost(strikes), "phase_of_flight", "avg_cost") == [("Climb", 100)]
    assert values(I.top_phase_avg_cost(strikes.where("id > 3")), "phase_of_flight", "avg_cost") == [("Approach", 24)]
    assert values(I.top_phase_avg_cost(strikes.where("id = 3")), "phase_of_flight") == []


def test_short_states_have_at_least_one_letter(strikes):
    assert values(I.fastest_short_state(strikes), "state") == [("Ohio",)]
    assert values(I.fastest_short_state(strikes.where("id IN (3, 5, 7)")), "state") == []


def test_order_lines_need_every_counterpart(spark):
    frame = spark.createDataFrame
    day = dt.date(1995, 3, 4)
    lines = frame([(1, 10, 5), (1, 10, 5), (1, 99, 2), (2, 10, 1), (3, 10, 1), (None, 10, 1)], "l_orderkey long, l_partkey long, l_quantity int")
    orders = frame([(1, 7, day), (2, 8, day)], "o_orderkey long, o_custkey long, o_orderdate date")
    parts = frame([(10, "bolt", "STEEL", 2.5)], "p_partkey long, p_name string, p_type string, p_retailprice double")
    customers = frame([(7, 1), (8, None)], "c_custkey long, c_nationkey long")
    found = order_details(lines, orders, parts, customers, frame([(1, "PERU")], "n_nationkey long, n_name string"))
    assert [tuple(r) for r in found.collect()] == [(1, day, 2.5, 5, "bolt", "STEEL", 7, "PERU")] * 2
