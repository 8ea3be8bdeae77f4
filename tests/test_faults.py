"""Tests for matching service requests to faults and work orders. All text is synthetic."""

from datetime import date, datetime, timedelta
from itertools import combinations
from random import Random

import pytest

from meterlake.operators import faults
from meterlake.operators.buildings import meter_days
from meterlake.operators.fault_matching import MatchCriteria, match_reports
from meterlake.operators.work_orders import ticket_table
from tests.builders import (
    make_building,
    make_input_df,
    reading,
    make_service_request,
    make_ticket,
    values,
)

LONG_LOG_TEXT = " ".join(f"line{i}" for i in range(3000))


def run_report_matching(spark, requests, tickets=(), matching=MatchCriteria()):
    tickets_df = ticket_table(
        make_input_df(spark, "work_orders", list(tickets)), date(2018, 3, 1)
    )
    return match_reports(
        make_input_df(spark, "service_requests", requests), tickets_df, matching
    )


@pytest.fixture(scope="module")
def reports(spark):
    requests = [
        make_service_request(1, "2017-01-01 23:59", "Pump leaks in bay 2"),
        make_service_request(2, "2017-01-22", "In BAY 2:\r\n the pump leaks!"),
        make_service_request(3, "2017-02-12", "The pump drips badly in bay 2"),
        make_service_request(4, "2017-03-06", "The pump drips badly in bay 2"),
        make_service_request(5, "2017-01-01", "Pump leaks in bay 2", building="B"),
        *(
            make_service_request(request_id, "2017-05-01", "故障中")
            for request_id in (6, 7)
        ),
        make_service_request(8, "2017-06-01", f"Alarm {LONG_LOG_TEXT}"),
        make_service_request(9, "2017-06-02", f"{LONG_LOG_TEXT} again"),
        *(
            make_service_request(request_id, "2017-05-01", text)
            for request_id, text in ((10, None), (11, "?"))
        ),
        *(
            make_service_request(request_id, None, "Pump leaks in bay 2")
            for request_id in (12, 13)
        ),
        *(
            make_service_request(request_id, "2017-01-01", "No heat", building=None)
            for request_id in (14, 15)
        ),
    ]
    tickets = [
        make_ticket(
            "first", "2017-01-05", "2017-01-09", description="Pump leaks in bay 2."
        ),
        make_ticket(
            "again", "2017-01-23", "2017-02-11", description="Pump leaks in bay 2."
        ),
        make_ticket("early", "2017-04-29", description="故障中"),
        make_ticket("done", "2017-06-01", "2017-06-02", description=LONG_LOG_TEXT),
        make_ticket("unasked", "2017-01-02", description="Fan rattles in bay 2"),
    ]
    return run_report_matching(spark, requests, tickets)


def test_similar_reports_within_three_weeks_cluster_transitively(reports):
    assignments = values(
        faults.assign_request_faults(reports), "request_id", "fault_id", "work_order_id"
    )
    assert sorted(assignments) == [
        *((request_id, 1, "first") for request_id in (1, 2, 3)),
        *((request_id, request_id, None) for request_id in (4, 5)),
        *((request_id, 6, "early") for request_id in (6, 7)),
        *((request_id, 8, "done") for request_id in (8, 9)),
        *((request_id, request_id, None) for request_id in range(10, 16)),
    ]


def test_fault_summary_classifies_each_outcome(reports):
    summary_df = faults.reported_faults(reports).filter("fault_id IN (1, 4, 6, 8)")
    columns = "fault_id requests work_orders days_to_work_order outcome".split()
    assert sorted(values(summary_df, *columns)) == [
        (1, 3, 2, 4, "Reported after closing"),
        (4, 1, 0, None, "No work order"),
        (6, 2, 1, -2, "Unresolved"),
        (8, 2, 1, 0, "Closed"),
    ]


def test_site_response_time_excludes_work_orders_created_before_first_request(
    spark, reports
):
    metadata_df = make_input_df(spark, "building_metadata", [make_building("A")])
    response_df = faults.summarize_site_response(
        faults.reported_faults(reports), metadata_df
    )
    assert set(values(response_df)) == {
        ("North", 12, 8, 5, 1, 1, 2.0),
        (None, 3, 3, 3, 0, 0, None),
    }


def test_compares_consumption_two_weeks_before_and_after_first_report(spark, reports):
    kwh_by_day = {
        "02-19": 99.0,
        "02-20": 2.0,
        "03-05": 4.0,
        "03-06": 7.0,
        "03-19": 9.0,
        "03-20": 99.0,
    }
    readings_df = make_input_df(
        spark,
        "meter_readings",
        [reading(f"2017-{day}", kwh) for day, kwh in kwh_by_day.items()],
    )
    consumption_df = faults.unattended_consumption(
        faults.reported_faults(reports), meter_days(readings_df)
    )
    columns = "fault_id days_before days_after avg_kwh_before avg_kwh_after change_kwh".split()
    assert sorted(values(consumption_df, *columns))[:2] == [
        (4, 2, 2, 3, 8, 5),
        (5, 0, 0, None, None, None),
    ]


def test_rare_token_blocking_matches_all_pairs_comparison(spark):
    rng = Random(4)
    vocabulary = [f"w{i}" for i in range(14)]
    days = [rng.randrange(100) for _ in range(400)]
    token_sets = [
        set(rng.choices(vocabulary, range(1, 15), k=rng.randint(1, 8))) for _ in days
    ]
    expected = list(range(len(days)))
    for a, b in combinations(range(len(days)), 2):
        if abs(days[a] - days[b]) <= 2 and 2 * len(
            token_sets[a] & token_sets[b]
        ) >= len(token_sets[a] | token_sets[b]):
            merged_ids = expected[a], expected[b]
            expected = [
                min(merged_ids) if fault_id in merged_ids else fault_id
                for fault_id in expected
            ]
    requests = [
        make_service_request(
            request_id,
            datetime(1969, 12, 1) + timedelta(day),
            " ".join(token_sets[request_id]),
        )
        for request_id, day in enumerate(days)
    ]
    assignments_df = faults.assign_request_faults(
        run_report_matching(spark, requests, matching=MatchCriteria(2, 0.5))
    )
    assert 100 < len(set(expected)) < 300
    assert sorted(values(assignments_df, "request_id", "fault_id")) == list(
        enumerate(expected)
    )


def test_near_duplicate_alarms_form_one_fault_but_dissimilar_short_notes_do_not(spark):
    notes = ["Room a1", "Room a2", "No heat b1", "No heat b2", "No heat"]
    alarms = [f"Chiller pressure alarm number {i}" for i in range(30_000)]
    requests = [
        make_service_request(request_id, "2017-01-01", text)
        for request_id, text in enumerate(notes + alarms)
    ]
    request_counts = values(
        faults.reported_faults(run_report_matching(spark, requests)),
        "fault_id",
        "requests",
    )
    assert sorted(request_counts) == [(0, 1), (1, 1), (2, 3), (5, 30_000)]


@pytest.mark.parametrize(
    "settings", [{"within_days": -1}, {"similarity": 0}, {"similarity": 1.1}]
)
def test_rejects_invalid_match_criteria(settings):
    with pytest.raises(ValueError, match="must be"):
        MatchCriteria(**settings)
