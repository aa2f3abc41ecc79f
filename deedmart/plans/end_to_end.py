"""End-to-end pipeline: CSV ingestion, star schema refresh, quality checks and KPIs."""

from pyspark.sql import DataFrame

from deedmart.plans.chain import process_pending_deliveries
from deedmart.plans.load import load_new_files
from deedmart.reports.kpis import kpis
from deedmart.sources.landing_zone import LandingZone
from deedmart.sources.table import LOAD_ID
from deedmart.sources.warehouse import Warehouse


def run_end_to_end(
    source_path: str, staging: LandingZone, warehouse: Warehouse
) -> DataFrame:
    """Stage new files from ``source_path``, refresh and validate, and return the KPIs per area.

    Validation results are written to the run history. KPIs are computed from the stored star
    schema even if a check fails.
    """
    load_new_files(staging, source_path)
    process_pending_deliveries(
        warehouse, staging.committed_rows(), staging.root, LOAD_ID, by_files=True
    )
    return kpis(warehouse.star(), by=["area_name"])
