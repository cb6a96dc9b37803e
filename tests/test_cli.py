"""End-to-end CLI tests, from source files to reports on disk."""

import json
from itertools import pairwise

import pytest

from tests.support import make_event, values, write_table
from wearmart import schemas
from wearmart.cli import build_parser, main
from wearmart.cli.streams import FEEDS
from wearmart.periods import Period
from wearmart.plans.attempts import RunInProgress, exclusive_run
from wearmart.plans.customers import restore_staging
from wearmart.plans.intake import distinct_events_table
from wearmart.plans.reporting import USER_REPORTS_TABLE
from wearmart.plans.summaries import daily_mart_table
from wearmart.sources.files import FileSources
from wearmart.sources.warehouse import MART
from wearmart.streaming.monitoring import device_state_table


@pytest.fixture
def run(warehouse, odd_dir):
    def run_command(name, *options, sources=True):
        warehouse_args = ["--warehouse", warehouse.root]
        main(
            [
                name,
                *map(str, options),
                *warehouse_args,
                *(["--sources", odd_dir] if sources else []),
            ]
        )

    return run_command


def test_report_includes_refreshed_hour(run, tmp_path, capsys):
    run("refresh", "--hour", "2024-03-01T03:00+03:00")
    run("report", "--user", "u-2", "--out", tmp_path, sources=False)
    assert capsys.readouterr().out.strip() == str(tmp_path / "report.json")
    items = json.loads((tmp_path / "report.json").read_text())["items"]
    assert [(item["user_id"], item["period_start"]) for item in items] == [
        ("u-2", "2024-03-01T00:00:00")
    ]


def test_reconciliation_fails_until_a_deleted_hour_is_rebuilt(run):
    window_args = ["--start", "2024-03-01 00:00", "--end", "2024-03-01 01:00"]
    run("backfill")
    run("delete-window", *window_args, sources=False)
    with pytest.raises(SystemExit, match="1 hours differ"):
        run("reconcile")
    run("backfill", *window_args)
    run("reconcile")


def test_seeded_warehouse_needs_no_external_sources(spark, run, tmp_path):
    run("seed", "--anchor", "2024-01-01 12:00")
    run("refresh", "--hour", "2024-01-01 11:00", sources=False)
    query = f"SELECT DISTINCT telemetry_events_count, errors_count FROM {MART}"
    run("sql", query, "--out", tmp_path / "result", sources=False)
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [(60, 3)]


def test_ingested_inbox_and_archive_events_reconcile_with_mart(
    spark, run, warehouse, odd_dir
):
    for command in ("copy-sources", "import-archive", "apply-changes"):
        run(command)
    run("backfill", sources=False)
    run("load-inbox", "--repair")
    run("reconcile", sources=False)
    events_df = warehouse.events.read()
    assert (
        events_df.count()
        > spark.read.parquet(f"{odd_dir}/telemetry_events.parquet").count()
    )
    assert events_df.count() == events_df.select("event_id").distinct().count()


def test_restored_mart_catches_up_and_serves_reports(spark, run, warehouse, tmp_path):
    for command in (
        "restore",
        "catch-up",
        "restate",
        "reconcile",
        "refresh-daily",
        "documents",
    ):
        run(command)
    run("all-reports", sources=False)
    run("answer-requests", "--out", tmp_path / "answers")
    responses_df = spark.read.parquet(str(tmp_path / "answers")).drop(
        "request_id", "row_no"
    )
    reports_df = warehouse.published(USER_REPORTS_TABLE).drop("row_no")
    assert not responses_df.isEmpty() and responses_df.subtract(reports_df).isEmpty()


def test_erasure_propagates_to_derived_tables(run, warehouse, odd_dir):
    restore_staging(
        warehouse, FileSources(warehouse.spark, odd_dir).customer_snapshots()
    )
    run("backfill")
    run("refresh-daily")
    run("compact-mart", sources=False)
    run("backfill", "--mart", "second")
    derived_tables = [
        daily_mart_table(warehouse),
        warehouse.hourly_table("second", schemas.MART),
    ]
    users_before = [set(values(table.read(), "user_id")) for table in derived_tables]
    run("erase-departed")
    for table, users in zip(derived_tables, users_before, strict=True):
        assert users - set(values(table.read(), "user_id")) == {"u-gone", "7"}


def test_erasure_aborts_when_customer_table_is_empty_or_missing(run, empty_dir):
    with pytest.raises(SystemExit, match="every user"):
        run("erase-departed", "--sources", empty_dir, sources=False)
    with pytest.raises(FileNotFoundError):
        run("erase-departed", sources=False)


def test_write_command_fails_fast_when_warehouse_is_locked(run, warehouse):
    with exclusive_run(warehouse), pytest.raises(RunInProgress):
        run("backfill")


def test_stream_once_processes_available_files(
    spark, run, warehouse, odd_dir, tmp_path
):
    changes_df = spark.read.parquet(f"{odd_dir}/crm_changes.parquet")
    changes_df.write.parquet(str(tmp_path / "feed"))
    run("stream", "customers", "--feed", tmp_path / "feed", "--once")
    assert not warehouse.customers.read().isEmpty()


@pytest.mark.parametrize("job", FEEDS)
def test_every_stream_starts_with_empty_feed(run, tmp_path, job):
    (tmp_path / "feed").mkdir()
    customer_feed_args = (
        ["--customer-feed", tmp_path / "feed"] if job == "warehouse" else []
    )
    run("stream", job, "--feed", tmp_path / "feed", *customer_feed_args, "--once")


def test_warehouse_stream_requires_both_feeds(run, tmp_path):
    (tmp_path / "feed").mkdir()
    with pytest.raises(SystemExit, match="--customer-feed"):
        run("stream", "warehouse", "--feed", tmp_path / "feed", "--once")


def test_backlog_is_processed_in_micro_batches(run, warehouse, tmp_path):
    (tmp_path / "feed").mkdir()
    for day in (1, 2):
        write_table(
            tmp_path / f"feed/{day}.parquet",
            [make_event(f"2024-01-0{day}")],
            schemas.EVENTS,
        )
    run(
        "stream",
        "devices",
        "--feed",
        tmp_path / "feed",
        "--files-per-batch",
        1,
        "--once",
    )
    changes_df = device_state_table(warehouse).changes().scan()
    assert values(changes_df, "batch_no", "event_count") == [(1, 1), (2, 2)]


def test_trained_model_scores_a_later_day(spark, run, tmp_path):
    run("train-risk", "--train-until", "2024-03-01", "--validate-until", "2024-03-04")
    run("score-risk", "--day", "2024-03-10", "--out", tmp_path / "risk")
    risk_scores = values(spark.read.parquet(str(tmp_path / "risk")), "risk")
    assert risk_scores and all(0 < score < 1 for score in risk_scores)


def test_resent_events_are_deduplicated_in_daily_runs(spark, run, warehouse, odd_dir):
    for start, end in pairwise(["2024-02-29", "2024-03-01", "2024-03-02"]):
        run("drop-resent", "--start", start, "--end", end)
    source_df = FileSources(spark, odd_dir).events(
        Period.between("2024-02-29", "2024-03-02")
    )
    assert (
        distinct_events_table(warehouse).read().count()
        == source_df.drop("event_id").distinct().count()
    )


def test_predefined_query_writes_parquet(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "null_violations",
            "--sources",
            odd_dir,
            "--out",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7


@pytest.mark.parametrize("faulty", [["--format", "pdf"], ["--start", "soon"]])
def test_rejects_invalid_options(faulty):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["report", "--warehouse", "w", "--user", "u", "--out", "o", *faulty]
        )
