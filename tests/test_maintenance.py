"""Tests for tickets, the context layer and efficiency measures. Ticket text is synthetic."""

import csv
import math
from datetime import date
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from meterlake.operators import maintenance, measures, work_orders
from meterlake.operators.buildings import meter_days
from meterlake.plans.adhoc import publish_stored_layers, run_read_only
from meterlake.plans.context_layer import build_context_layer, load_context_layer
from meterlake.sources.csv_files import read_table_csv, write_table_csv
from meterlake.sources.store import Store
from tests.builders import make_input_df, reading, make_ticket, values
from tests.comparison import assert_same_rows

AS_OF = date(2018, 3, 1)
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        '"quoted" word',
        "back\\",
        '\\"',
        "#note",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "\n",
        "\ttab\t",
        "点検 ⚠️",
        "null",
        "x" * 50_000,
    ),
    "\uffff",
]


def make_tickets_df(spark, *rows):
    return work_orders.ticket_table(
        make_input_df(spark, "work_orders", list(rows)), AS_OF
    )


def make_meter_days_df(spark, kwh_by_day):
    rows = [reading(day, kwh) for day, kwh in kwh_by_day.items()]
    return meter_days(make_input_df(spark, "meter_readings", rows))


@pytest.fixture
def built_store(spark, store):
    with store.transaction() as txn:
        txn.replace("dim_building", spark.range(3))
    return store


def test_csv_round_trip_preserves_text(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, str(i), text) for i, text in enumerate(EDGE_CASE_TEXTS)],
        "first string, id string, last string",
    )
    write_table_csv(df, str(tmp_path / "export"))
    assert_same_rows(read_table_csv(spark, str(tmp_path / "export"), df.columns), df)


def test_read_csv_reports_missing_column(spark, tmp_path):
    (tmp_path / "table.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="lacks the columns c"):
        read_table_csv(spark, str(tmp_path / "table.csv"), ["a", "c"])


def test_read_csv_rejects_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_table_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_context_layer_loads_by_column_name_and_preserves_other_tables(
    spark, tmp_path, built_store
):
    with open(tmp_path / "tickets.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, ["extra", *reversed(work_orders.TICKET_FIELDS)])
        writer.writeheader()
        writer.writerow(
            make_ticket("WO-1", "2018-02-01", description='Says "hot",\nagain')
        )
    (tmp_path / "measures.csv").write_text(
        "eem_name,eem_id,document,cat_lev1,cat_lev2\nSeal,7,,,"
    )
    (tmp_path / "targets.csv").write_text("site_id,target_eui\nNorth,13.5")
    *paths, targets_path = (
        str(tmp_path / f"{name}.csv") for name in ("tickets", "measures", "targets")
    )
    for _ in range(2):
        layer = load_context_layer(
            spark, *paths, built_store.location, AS_OF, targets_path
        )

    assert layer.row_counts == {"work_orders": 1, "measures": 1, "site_targets": 1}
    assert values(spark.table("context_site_targets")) == [("North", 13.5)]
    assert values(spark.table("context_work_orders"), "description", "days_open") == [
        ('Says "hot",\nagain', 28)
    ]
    assert values(spark.table("context_measures")) == [(7, None, None, None, "Seal")]
    reopened_store = Store(spark, built_store.location)
    assert reopened_store.folders("dim_building") == built_store.folders("dim_building")


def test_context_layer_requires_store_but_not_measures(
    spark, tmp_path, built_store, caplog
):
    raw_df = make_input_df(spark, "work_orders", [make_ticket("1")])
    missing_path = str(tmp_path / "absent")
    assert (
        build_context_layer(raw_df, str(tmp_path), missing_path, missing_path, AS_OF)
        is None
    )
    assert "Loading nothing" in caplog.text and not (tmp_path / "absent").exists()
    layer = build_context_layer(
        raw_df, str(tmp_path), missing_path, built_store.location, AS_OF
    )
    assert (
        layer.row_counts == {"work_orders": 1}
        and "Skipping the measures" in caplog.text
    )


def test_adhoc_queries_are_read_only(spark, tmp_path, built_store):
    raw_df = make_input_df(
        spark, "work_orders", [make_ticket("1"), make_ticket("2", priority="Low")]
    )
    build_context_layer(
        raw_df, str(tmp_path), str(tmp_path / "absent"), built_store.location, AS_OF
    )
    publish_stored_layers(spark, built_store.location)
    for statement in [
        "DROP VIEW context_work_orders",
        "SET spark.sql.ansi.enabled = false",
        "SELECT 1; DROP VIEW context_work_orders",
        "EXECUTE IMMEDIATE 'DROP VIEW context_work_orders'",
        f"WITH t AS (SELECT 1 a) INSERT OVERWRITE DIRECTORY '{tmp_path}/x' USING csv TABLE t",
        "FROM context_work_orders INSERT INTO context_work_orders SELECT *",
    ]:
        with pytest.raises(ValueError, match="read-only"):
            run_read_only(spark, statement)
    query = "-- low ones\nSELECT work_order_id FROM context_work_orders WHERE priority = :level;"
    assert values(run_read_only(spark, query, level="Low")) == [("2",)]


def test_ticket_is_overdue_after_30_days(spark):
    tickets_df = make_tickets_df(
        spark,
        make_ticket("30", "2018-01-30"),
        make_ticket("31", "2018-01-29"),
        make_ticket("no status", "2018-01-01", status=""),
        make_ticket("no date", "soon"),
    )
    assert values(work_orders.overdue_work_orders(tickets_df), "work_order_id") == [
        ("31",)
    ]


def test_period_consumption_uses_inclusive_date_range(spark):
    out_of_range = {"0001-01-01": 7.0, "2017-01-30": math.inf}
    daily_df = make_meter_days_df(
        spark, {**out_of_range, "2017-01-31": 1.0, "2017-03-01": 2.0}
    )
    tickets_df = make_tickets_df(
        spark,
        make_ticket("ends", "2017-01-31", "2017-03-01"),
        make_ticket("far end", "2017-02-01", "9999-12-31"),
        make_ticket("gap", "2017-02-01", "2017-02-28"),
        make_ticket("reversed", "2017-03-01", "2017-01-31"),
    )
    usage_df = maintenance.work_order_period_consumption(
        tickets_df, daily_df, AS_OF
    ).orderBy("work_order_id")
    assert values(usage_df, "total_kwh", "days_with_data") == [
        (3, 2),
        (2, 1),
        (None, 0),
        (None, 0),
    ]


def test_claimed_savings_are_checked_against_usage_before_and_after_ticket(spark):
    kwh_by_day = {
        "2016-12-31": 999,
        "2017-01-01": 100,
        "2017-01-31": 999,
        "2017-03-03": 87.5,
    }
    daily_df = make_meter_days_df(spark, {**kwh_by_day, "2017-03-04": 999})
    notes = {
        "met": "About 12.5 % less, later 40%",
        "missed": "Saves 13%",
        "none": "Saves a lot",
    }
    tickets_df = make_tickets_df(
        spark,
        *(
            make_ticket(key, "2017-01-31", "2017-02-01", resolution_notes=notes[key])
            for key in notes
        ),
    )
    assert sorted(values(maintenance.claimed_savings_check(tickets_df, daily_df))) == [
        ("met", "A", 12.5, 12.5, True),
        ("missed", "A", 13, 12.5, False),
    ]


def test_spike_is_attributed_to_nearest_ticket_not_already_closed(spark):
    spikes_df = spark.createDataFrame(
        [("A", "gas", date(2017, 1, 10), 4.0)],
        "building_id string, meter_type string, date date, z_score double",
    )
    tickets_df = make_tickets_df(
        spark,
        make_ticket("0 closed the day before", "2017-01-08", "2017-01-09"),
        make_ticket("1 two days after", "2017-01-12"),
        make_ticket("2 two days before", "2017-01-08", "2017-01-10"),
        make_ticket("3 a week after", "2017-01-17"),
        make_ticket("4 too late", "2017-01-18"),
    )
    attributed_df = maintenance.spike_ticket_attribution(spikes_df, tickets_df)
    assert values(attributed_df, "related_tickets", "nearest_work_order_id") == [
        (3, "1 two days after")
    ]


def test_spike_attribution_ignores_equidistant_ticket_created_after_window(spark):
    spikes_df = spark.createDataFrame(
        [("A", "gas", date(2017, 3, 15), 4.0)],
        "building_id string, meter_type string, date date, z_score double",
    )
    tickets_df = make_tickets_df(
        spark, make_ticket("WO-2", "2017-03-05"), make_ticket("WO-1", "2017-03-25")
    )
    attributed_df = maintenance.spike_ticket_attribution(spikes_df, tickets_df)
    assert values(attributed_df, "related_tickets", "nearest_work_order_id") == [
        (1, "WO-2")
    ]


def test_matching_equals_brute_force_when_all_measures_share_a_token(spark):
    rng = Random(0)
    vocabulary = [f"word{letter}" for letter in "abcdefghijklmnopqrst"]

    def sample_tokens(*required):
        return {*required, *rng.choices(vocabulary, range(1, 21), k=rng.randint(0, 6))}

    names = [sample_tokens("pump") for _ in range(300)]
    texts = [
        sample_tokens(*rng.sample(["pump", "unknown"], rng.randint(0, 2)))
        for _ in range(200)
    ]
    expected = []
    for ticket_id, text in enumerate(texts):
        scored = {
            (-len(text & name) / len(text | name), names.index(name)) for name in names
        }
        top_matches = enumerate(sorted(scored)[:3], start=1)
        expected += [
            (str(ticket_id), rank, eem_id, -score)
            for rank, (score, eem_id) in top_matches
            if score
        ]

    rows = [
        {"eem_id": n, "cat_lev1": "HVAC", "eem_name": " ".join(w)}
        for n, w in enumerate(names)
    ]
    catalogue_df = measures.measure_catalogue(
        make_input_df(spark, "efficiency_measures", rows)
    )
    tickets = [
        make_ticket(str(n), description=" ".join(text)) for n, text in enumerate(texts)
    ]
    matched_df = measures.ticket_measure_match(
        make_tickets_df(spark, *tickets), catalogue_df
    )
    assert sorted(values(matched_df)) == sorted(expected)


def test_matching_treats_full_text_as_token_set(spark):
    names = [
        "Clean the chiller pump",
        "PUMP, chiller: clean",
        "Pump",
        "Swap pump",
        "Tune pump",
    ]
    rows = [
        {"eem_id": n, "cat_lev1": "HVAC", "eem_name": name}
        for n, name in enumerate(names)
    ]
    catalogue_df = measures.measure_catalogue(
        make_input_df(spark, "efficiency_measures", rows)
    )
    tickets_df = make_tickets_df(
        spark, make_ticket("1", description="log " * 9000 + "pump Pump CHILLER")
    )
    matched_df = measures.ticket_measure_match(tickets_df, catalogue_df).orderBy(
        "match_rank"
    )
    assert values(matched_df, "eem_id", "similarity") == [
        (0, 2 / 3),
        (2, 1 / 2),
        (3, 1 / 3),
    ]
