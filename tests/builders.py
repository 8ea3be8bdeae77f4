"""Test data builders for the input tables, with defaults for unspecified fields."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.sources.tables import SCHEMAS


def parse_timestamp(moment: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(moment) if isinstance(moment, str) else moment


def minute(
    moment, kw=1.2, volts=230, submeters=(1, 2, 3), household=1, **fields
) -> dict:
    """Build a ``household_readings`` row."""
    moment = parse_timestamp(moment)
    measures = {
        "global_active_power": kw,
        "global_reactive_power": 0.1,
        "voltage": volts,
        "global_intensity": 5,
        **{f"sub_metering_{index}": wh for index, wh in enumerate(submeters, start=1)},
    }
    return {
        "household_id": household,
        "reading_date": f"{moment.day}/{moment.month}/{moment.year}",
        "reading_time": f"{moment:%H:%M:%S}",
        **{
            name: "?" if value is None else str(value)
            for name, value in measures.items()
        },
        "received_at": moment + timedelta(hours=1),
        **fields,
    }


def reading(
    ts, kwh, building="A", meter="electricity", received=None, site="North"
) -> dict:
    """Build a ``meter_readings`` row."""
    ts = parse_timestamp(ts)
    return {
        "source_site": site,
        "building_id": building,
        "meter_type": meter,
        "ts": ts,
        "kwh": kwh,
        "received_at": parse_timestamp(received)
        or (ts or datetime(2017, 1, 1)) + timedelta(hours=12),
    }


def make_building(
    building_id, sqft=1000.0, site="North", usage="Office", **fields
) -> dict:
    """Build a ``building_metadata`` row."""
    base_fields = {
        "building_id": building_id,
        "sqft": sqft,
        "site_id": site,
        "primaryspaceusage": usage,
    }
    return {**base_fields, **fields}


def make_ticket(work_order_id, created="2017-01-10", closed="", **fields) -> dict:
    """Build a ``work_orders`` row."""
    return {
        "work_order_id": work_order_id,
        "building_id": "A",
        "created_date": created,
        "closed_date": closed,
        "priority": "Critical",
        "category": "HVAC",
        "status": "Closed" if closed else "Open",
        **fields,
    }


def update(update_id, changed_at, work_order_id, **fields) -> dict:
    """Build a ``work_order_updates`` row."""
    return {
        "update_id": update_id,
        "changed_at": parse_timestamp(changed_at),
        **make_ticket(work_order_id, **fields),
    }


def make_service_request(request_id, created, description, building="A") -> dict:
    """Build a ``service_requests`` row."""
    base_fields = {
        "request_id": request_id,
        "building_id": building,
        "description": description,
    }
    return {**base_fields, "created_at": parse_timestamp(created)}


def make_file_lines(
    lines, name="gas_cleaned.csv", export=1, first_line_no=0
) -> list[dict]:
    """Build the ``meter_file_lines`` rows for one file."""
    return [
        {"export_id": export, "file_name": name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=first_line_no)
    ]


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_input_df(spark, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to a folder; tables missing from ``tables`` are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
