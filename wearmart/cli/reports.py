"""Commands that serve reports from the mart."""

from wearmart.cli.commands import (
    CLAIM_OPTION,
    OUT_OPTION,
    RANGE_OPTIONS,
    SOURCE_FILES_OPTION,
    SOURCES_OPTION,
    WAREHOUSE_OPTIONS,
    CommandGroup,
    Option,
    Run,
)
from wearmart.operators.documents import DEFAULT_FORMAT, FORMATS
from wearmart.plans import reporting

commands = CommandGroup()

_USER = Option("--user", required=True, help="verified id of the report's owner")
_FORMAT = Option("--format", choices=FORMATS, default=DEFAULT_FORMAT)


@commands.add(*WAREHOUSE_OPTIONS, _USER, *RANGE_OPTIONS, _FORMAT, OUT_OPTION)
def report(run: Run) -> None:
    """Export one user's report to a file and print its path."""
    options = run.options
    path = reporting.export_report(
        run.warehouse,
        options.user,
        options.out,
        options.start,
        options.end,
        options.format,
    )
    print(path)


@commands.add(*WAREHOUSE_OPTIONS, *RANGE_OPTIONS)
def all_reports(run: Run) -> None:
    """Publish all user reports as a single table."""
    reporting.publish_all_reports(run.warehouse, run.period)


@commands.add(*WAREHOUSE_OPTIONS, SOURCES_OPTION, _FORMAT)
def documents(run: Run) -> None:
    """Refresh each customer's pre-rendered report and remove reports for former customers."""
    reporting.republish_documents(
        run.warehouse, run.sources.customers(), run.options.format
    )


@commands.add(*WAREHOUSE_OPTIONS, SOURCE_FILES_OPTION, CLAIM_OPTION, OUT_OPTION)
def answer_requests(run: Run) -> None:
    """Write the results of pending report requests as Parquet and store rejected requests."""
    results_df = reporting.answer_requests(
        run.warehouse, run.files.report_requests(), run.options.claim
    )
    results_df.write.parquet(run.options.out)
