"""Copy hourly mart data to the serving database that backs a web service."""

from wearmart.periods import Period
from wearmart.plans.attempts import DEFAULT_RETRY, RetryPolicy
from wearmart.sources.databases import DatabaseTable, period_condition
from wearmart.sources.warehouse import Warehouse


class IncompleteCopy(RuntimeError):
    """Raised when the target row count does not match the source after a copy."""


def copy_to_database(
    warehouse: Warehouse,
    target: DatabaseTable,
    period: Period,
    num_connections: int = 8,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> None:
    """Overwrite a period in an existing table with the mart's schema, even if the source is empty.

    A task lost just after committing inserts duplicates when retried, so the row count is
    verified after the write and the period is overwritten again on a mismatch.
    """
    if not (period.is_bounded and period.is_whole_hours):
        raise ValueError(
            f"a copy covers whole clock hours between two bounds, got {period}"
        )
    spark = warehouse.spark
    mart_rows = warehouse.mart.read(period)
    expected_count = mart_rows.count()
    period_predicate = period_condition(period, "period_start")

    def overwrite_period() -> None:
        target.delete(spark, period_predicate)
        target.append(mart_rows, num_connections)
        if (actual_count := target.count(spark, period_predicate)) != expected_count:
            raise IncompleteCopy(
                f"{target.name} holds {actual_count} rows of {period}, not {expected_count}"
            )

    retry.run("database copy", overwrite_period)
