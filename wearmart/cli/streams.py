"""CLI command for running streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wearmart import schemas
from wearmart.cli.commands import (
    CLAIM_OPTION,
    SOURCES_OPTION,
    WAREHOUSE_OPTIONS,
    CommandGroup,
    Option,
    Run,
)
from wearmart.streaming import intake, mart, monitoring, requests, takeover
from wearmart.streaming.feeds import run_available_now, read_parquet_stream
from wearmart.streaming.windows import DEFAULT_LATENESS

commands = CommandGroup()

# Input schema for each streaming job.
FEEDS = {
    "staging": schemas.EVENTS,
    "mart": schemas.EVENTS,
    "corrections": schemas.EVENTS,
    "error-rates": schemas.EVENTS,
    "devices": schemas.EVENTS,
    "batteries": schemas.EVENTS,
    "silences": schemas.EVENTS,
    "inbox": schemas.INBOX,
    "customers": schemas.CUSTOMER_CHANGES,
    "warehouse": schemas.INBOX,
    "requests": schemas.REPORT_REQUESTS,
}


@commands.add(
    Option("job", choices=FEEDS),
    *WAREHOUSE_OPTIONS,
    SOURCES_OPTION,
    Option("--feed", required=True, help="folder in which Parquet files land"),
    Option("--customer-feed", help="for the warehouse job, where customer writes land"),
    Option("--files-per-batch", type=int, help="most files that one micro-batch takes"),
    Option(
        "--lateness",
        default=DEFAULT_LATENESS,
        help="how long a window waits for late events",
    ),
    Option("--once", action="store_true", help="stop when the landed files are done"),
    CLAIM_OPTION,
)
def stream(run: Run) -> None:
    """Run a streaming job over the files that land in a folder."""
    options = run.options
    feed = read_parquet_stream(
        run.spark, options.feed, FEEDS[options.job], options.files_per_batch
    )
    if options.once:
        run_available_now(_build_stream_writer(run, feed))
    else:
        _build_stream_writer(run, feed).start().awaitTermination()


def _build_stream_writer(run: Run, feed: DataFrame) -> DataStreamWriter:
    warehouse = run.warehouse
    lateness = run.options.lateness
    match run.options.job:
        case "staging":
            return mart.stage_closed_hours(warehouse, feed, lateness)
        case "mart":
            return mart.maintain_mart(warehouse, feed, run.sources, lateness)
        case "corrections":
            return mart.correct_mart(warehouse, feed, run.sources)
        case "error-rates":
            return monitoring.watch_error_rates(warehouse, feed, run.sources, lateness)
        case "devices":
            return monitoring.track_devices(warehouse, feed)
        case "batteries":
            return monitoring.watch_batteries(warehouse, feed, run.sources)
        case "silences":
            return monitoring.watch_silences(warehouse, feed)
        case "inbox":
            return intake.ingest_messages(warehouse, feed)
        case "customers":
            return intake.maintain_customers(warehouse, feed)
        case "warehouse":
            return takeover.maintain_warehouse(
                warehouse, feed, _read_customer_feed(run)
            )
        case "requests":
            return requests.serve_requests(warehouse, feed, run.options.claim)
    raise ValueError(f"there is no streaming job {run.options.job!r}")


def _read_customer_feed(run: Run) -> DataFrame:
    feed_path = run.options.customer_feed
    if feed_path is None:
        raise SystemExit("the warehouse job needs --customer-feed")
    return read_parquet_stream(
        run.spark, feed_path, schemas.CUSTOMER_CHANGES, run.options.files_per_batch
    )
