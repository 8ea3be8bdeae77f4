"""Tests for saved queries and built-in reports against a store built from CSV files."""

import re

import pytest
from pytest import approx

from meterlake.cli import main
from meterlake.plans.buildings_layer import open_buildings_layer
from meterlake.plans.context_layer import export_tickets
from meterlake.plans.household_layer import open_household_layer
from meterlake.queries import buildings, goals, household
from meterlake.queries.catalog import get_saved_queries
from tests.builders import make_input_df, make_ticket, values
from tests.sample_files import MINUTE_READINGS_CSV, write_export

# Synthetic test data: a later meter export and two service requests.
NEXT_YEAR_CSV = "timestamp,A,B.1\n2017-03-01 08:00:00,1,9\n2017-04-01 09:00:00,3,11\n"
REQUESTS_CSV = """request_id,building_id,created_at,description
7,A,2017-03-01 08:00:00,Pump leaks
8,A,2017-03-04 09:00:00,"The pump,
leaks"
"""


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("lake")
    store_path = str(base_dir / "store")
    export_path = write_export(base_dir / "export")
    files = {
        "export/2016/electricity_cleaned.csv": NEXT_YEAR_CSV,
        "minutes.txt": MINUTE_READINGS_CSV,
        "requests.csv": REQUESTS_CSV,
        "targets.csv": "site_id,target_eui\nNorth,10\n",
        "measures.csv": "eem_id,document,cat_lev1,cat_lev2,eem_name\n1,,HVAC,,Tune the pump\n",
    }
    for name, content in files.items():
        (base_dir / name).write_text(content)
    tickets = [make_ticket("1", building_id="B.1"), make_ticket("2", priority="Low")]
    tickets_path = export_tickets(
        make_input_df(spark, "work_orders", tickets), str(base_dir)
    )
    context_args = [
        tickets_path,
        f"{base_dir}/measures.csv",
        store_path,
        "--targets",
        f"{base_dir}/targets.csv",
    ]
    assert main(["build-buildings", export_path, store_path]) == 0
    assert (
        main(
            ["build-household", f"{base_dir}/minutes.txt", store_path, "--tariff", "10"]
        )
        == 0
    )
    assert (
        main(["load-context", *context_args, "--requests", f"{base_dir}/requests.csv"])
        == 0
    )
    return store_path


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI command and returns its output tables keyed by name."""

    def run_command(*args):
        output_dir = tmp_path_factory.mktemp("output")
        assert main([*args, "--output", str(output_dir)]) == 0
        return {
            table_dir.name: spark.read.parquet(str(table_dir))
            for table_dir in output_dir.iterdir()
        }

    return run_command


def get_partition_filters(df):
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return " ".join(re.findall("PartitionFilters: .*", plan))


@pytest.mark.parametrize(
    ("name", "settings", "columns", "expected"),
    [
        (
            "building_eui_ranking",
            ["n=1"],
            "building_id total_kwh_2016_2017",
            [("B.1", 80)],
        ),
        (
            "building_hourly_profile",
            ["usage=Education"],
            "hour avg_kwh",
            [(8, 23), (9, 11)],
        ),
        (
            "work_order_period_consumption",
            ["priorities=Low"],
            "priority total_kwh",
            [("Low", 4)],
        ),
        ("reported_faults", ["within_days=3"], "fault_id requests", [(7, 2)]),
        ("yearly_totals", [], "total_cost_eur", [(2.43,)]),
    ],
)
def test_saved_queries_run_against_store(lake, run, name, settings, columns, expected):
    result_df = run("query", name, lake, *(f"--set={setting}" for setting in settings))[
        name
    ]
    assert sorted(values(result_df, *columns.split())) == expected


def test_query_requiring_raw_table_raises_on_store(spark, lake):
    with pytest.raises(ValueError, match="needs the raw table meter_file_lines"):
        buildings.meter_file_staging(spark, lake)


def test_meter_goal_and_ticket_reports_resolve_against_store(spark, lake):
    raw_table_queries = {
        buildings.meter_file_staging,
        goals.monthly_eui_restatement,
        household.household_rejected_readings,
    }
    module_names = ("household", "buildings", "goals", "maintenance")
    for query in set(get_saved_queries().values()) - raw_table_queries:
        if query.__module__.endswith(module_names):
            assert query(spark, lake).columns
