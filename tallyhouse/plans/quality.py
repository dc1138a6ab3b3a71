"""Run data quality checks on the silver layer."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.quality import STANDARD_CHECKS, QualityCheck
from tallyhouse.plans.batch import Batch, Step
from tallyhouse.sources.inputs import create_local_df
from tallyhouse.sources.schemas import AUDIT_SCHEMAS
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

RESULTS_TABLE = "quality_results"


def run_quality_checks(
    batch: Batch, checks: Sequence[QualityCheck] = STANDARD_CHECKS
) -> DataFrame:
    """Run each check, persist its findings, then write and return audit.quality_results.

    A check on a table that was never loaded gets the status `error`. Findings and errors in one
    check do not stop the other checks or fail the batch.
    """
    warehouse = batch.warehouse
    warehouse.create("audit", [RESULTS_TABLE])

    def write_findings(check: QualityCheck) -> int:
        table, findings = _prepare_findings(warehouse, check)
        return table.replace(findings)

    steps = [
        Step("findings", check.name, partial(write_findings, check)) for check in checks
    ]
    finding_counts = batch.run(steps, keep_going=True)
    result_rows = [
        {
            "check_name": check.name,
            "findings": finding_counts.get(check.name),
            "status": check.status(finding_counts.get(check.name)),
        }
        for check in checks
    ]
    results = create_local_df(
        warehouse.spark, result_rows, AUDIT_SCHEMAS[RESULTS_TABLE]
    ).coalesce(1)
    write_results = partial(warehouse.replace, "audit", RESULTS_TABLE, results)
    batch.run([Step("audit", RESULTS_TABLE, write_results, durable=False)])
    return warehouse.read("audit", RESULTS_TABLE)


def read_findings(warehouse: Warehouse, check: QualityCheck) -> DataFrame:
    """Return the rows flagged by the check's most recent run."""
    table, _ = _prepare_findings(warehouse, check)
    return table.read()


def _prepare_findings(
    warehouse: Warehouse, check: QualityCheck
) -> tuple[Table, DataFrame]:
    """Return the check's findings table and a DataFrame of the rows it currently flags."""
    findings = check.find(warehouse.read_loaded("silver", check.table))
    root = warehouse.folder / f"findings/{check.name}"
    return Table(warehouse.spark, root, findings.schema), findings
