"""End-to-end CLI tests, from input files to query results."""

from meterlake.cli import main
from meterlake.plans.context_layer import export_tickets
from meterlake.plans.household_layer import open_household_layer
from meterlake.rules import Rules
from meterlake.sources.store import Store
from tests.builders import make_input_df, make_ticket
from tests.sample_files import MINUTE_READINGS_CSV, write_export


def test_layers_share_a_store_and_are_queryable_with_sql(spark, tmp_path, capsys):
    readings_path = tmp_path / "minutes.txt"
    store_dir = str(tmp_path / "store")
    output_dir = tmp_path / "out"
    readings_path.write_text(MINUTE_READINGS_CSV)
    tickets_path = export_tickets(
        make_input_df(spark, "work_orders", [make_ticket("1")]), str(tmp_path)
    )
    query = """SELECT (SELECT count(*) FROM household_dim_time) * 100
        + (SELECT count(*) FROM buildings_dim_time) AS hours"""
    for command in [
        ["build-household", str(readings_path), store_dir, "--tariff", "0.3"],
        ["build-buildings", write_export(tmp_path / "export"), store_dir],
        ["load-context", tickets_path, str(tmp_path / "no-measures.csv"), store_dir],
        ["compact", store_dir],
        ["change-rules", store_dir, "--peak-hours", "7", "22"],
        ["reports", store_dir, "--output", str(output_dir)],
        ["check", store_dir],
        ["sql", store_dir, query],
    ]:
        assert main(command) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ["month_sum", "meter_flagged", "site_agrees", "|503 "]
    )
    assert len(list(output_dir.iterdir())) == 7
    assert open_household_layer(spark, store_dir).rules == Rules(0.3, 7, 22)


def test_saved_job_writes_tables_to_given_store(spark, odd_dir, tmp_path):
    assert main(["query", "work_orders_merge", odd_dir, "--store", str(tmp_path)]) == 0
    assert "current_work_orders" in Store(spark, str(tmp_path))


def test_saved_query_accepts_parameters(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "top_buildings",
                odd_dir,
                "--set",
                "n=3",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top_buildings")).count() == 3


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "The ten buildings that use the most electricity." in capsys.readouterr().out


def test_invalid_usage_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["reports", str(tmp_path)]) == 1
    assert main(["query", "nonsense", str(tmp_path)]) == 1
    assert main(["compact", str(tmp_path)]) == 1
    stderr = capsys.readouterr().err
    assert "has not been built" in stderr and "no saved query nonsense" in stderr
