"""Queries on faults that tenants reported to the help desk."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import faults
from meterlake.operators.fault_matching import MatchCriteria, match_reports
from meterlake.queries.inputs import Inputs, open_inputs
from meterlake.rules import ELECTRICITY


def _match_input_reports(
    inputs: Inputs, matching: MatchCriteria = MatchCriteria()
) -> DataFrame:
    return match_reports(inputs.requests(), inputs.tickets(), matching)


def service_request_faults(
    spark: SparkSession,
    data_dir: str,
    *,
    within_days: int = MatchCriteria.within_days,
    similarity: float = MatchCriteria.similarity,
) -> DataFrame:
    """Link each service request to the fault it reports and to that fault's work order."""
    matching = MatchCriteria(within_days, similarity)
    return faults.assign_request_faults(
        _match_input_reports(open_inputs(spark, data_dir), matching)
    )


def reported_faults(
    spark: SparkSession,
    data_dir: str,
    *,
    within_days: int = MatchCriteria.within_days,
    similarity: float = MatchCriteria.similarity,
) -> DataFrame:
    """Summarize each tenant-reported fault with its report count, duration and outcome."""
    matching = MatchCriteria(within_days, similarity)
    return faults.reported_faults(
        _match_input_reports(open_inputs(spark, data_dir), matching)
    )


def site_fault_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's reported faults that have no work order, are still open or recurred."""
    inputs = open_inputs(spark, data_dir)
    return faults.summarize_site_response(
        faults.reported_faults(_match_input_reports(inputs)), inputs.buildings()
    )


def unattended_fault_consumption(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = 14,
    meter_type: str = ELECTRICITY,
) -> DataFrame:
    """Measure the change in electricity use around each reported fault that has no work order."""
    inputs = open_inputs(spark, data_dir)
    faults_df = faults.reported_faults(_match_input_reports(inputs))
    return faults.unattended_consumption(
        faults_df, inputs.meter_days(), window_days, meter_type
    )
