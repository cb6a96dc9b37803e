"""Commands for device analytics: ad hoc SQL, predefined queries and the error risk model."""

import inspect
from datetime import date

from wearmart.cli.commands import (
    OUT_OPTION,
    RANGE_OPTIONS,
    SOURCE_FILES_OPTION,
    SOURCES_OPTION,
    WAREHOUSE_OPTIONS,
    CommandGroup,
    Option,
    Run,
)
from wearmart.models import error_risk
from wearmart.plans.views import create_views
from wearmart.queries.catalog import all_queries

commands = CommandGroup()


def _query_option() -> Option:
    descriptions = (
        f"{name}\n    {inspect.getdoc(query)}" for name, query in all_queries().items()
    )
    return Option(
        "name", choices=all_queries(), metavar="NAME", help="\n".join(descriptions)
    )


def _day_option(flag: str, description: str) -> Option:
    return Option(
        flag, type=date.fromisoformat, required=True, metavar="DAY", help=description
    )


@commands.add(
    Option("statement", help="a query in Spark SQL"),
    *WAREHOUSE_OPTIONS,
    *RANGE_OPTIONS,
    OUT_OPTION,
)
def sql(run: Run) -> None:
    """Run a SQL query against the warehouse tables and write the result as Parquet."""
    create_views(run.warehouse, run.period)
    run.spark.sql(run.options.statement).write.parquet(run.options.out)


@commands.add(_query_option(), SOURCE_FILES_OPTION, OUT_OPTION)
def query(run: Run) -> None:
    """Run a predefined query against the source files and write the result as Parquet."""
    all_queries()[run.options.name](run.spark, run.options.sources).write.parquet(
        run.options.out
    )


@commands.add(
    *WAREHOUSE_OPTIONS,
    SOURCES_OPTION,
    _day_option("--train-until", "last day to learn from"),
    _day_option("--validate-until", "last of the later days to measure the model on"),
)
def train_risk(run: Run) -> None:
    """Train the next-day error model and save it with its holdout validation metrics."""
    cutoff_dates = run.options.train_until, run.options.validate_until
    error_risk.train_and_validate(run.warehouse, run.sources.events(), *cutoff_dates)


@commands.add(
    *WAREHOUSE_OPTIONS,
    SOURCES_OPTION,
    _day_option("--day", "day whose devices are scored"),
    OUT_OPTION,
)
def score_risk(run: Run) -> None:
    """Write a next-day error risk score for each active device using the saved model."""
    error_risk.score_day(run.warehouse, run.sources, run.options.day).write.parquet(
        run.options.out
    )
