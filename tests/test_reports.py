"""Tests for report row limits, time bounds, requests and CSV/JSON exports, using synthetic data."""

import csv
import io
import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import hour

from tests.support import (
    to_datetime,
    customer,
    make_customers_df,
    make_event,
    make_events_df,
    run_sql,
    values,
)
from wearmart.operators.frames import create_literal_df
from wearmart.operators.reports import (
    REPORT_LIMIT,
    build_all_reports,
    build_page_index,
    build_user_report,
)
from wearmart.operators.requests import (
    validate_requests,
    with_report_offsets,
    get_request_outcomes,
)
from wearmart.periods import HOUR, Period
from wearmart.plans import reporting
from wearmart.plans.maintenance import backfill
from wearmart.queries.reports import (
    ALL_USER_REPORTS_SQL,
    bulk_csv_reports,
    bulk_json_reports,
)
from wearmart.schemas import MART, REPORT_REQUESTS
from wearmart.sources.exports import read_csv_report, read_json_report
from wearmart.sources.warehouse import Warehouse

START = to_datetime("2024-01-01")
HOURS = 2600


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """Return a warehouse where user "a" has two devices and more mart rows than REPORT_LIMIT."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("busy")))
    rows = [
        make_event(START + i * HOUR, "a", device)
        for i in range(HOURS)
        for device in ("p2", "p1")
    ]
    backfill(
        warehouse.mart,
        make_events_df(spark, [*rows, make_event(START, "b")]),
        make_customers_df(spark, []),
    )
    return warehouse


def parse_csv(body):
    assert body.endswith("\n")
    header, *records = csv.reader(io.StringIO(body, newline=""))
    assert header == MART.names

    def parse_timestamp(text):
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")

    parsers = [parse_timestamp] * 2 + [str] * 5 + [int, int, float, float, int, int]
    return [
        [parse(text) for parse, text in zip(parsers, record, strict=True)]
        for record in records
    ]


def parse_json(body):
    items = json.loads(body, parse_constant=pytest.fail)["items"]
    assert all(list(item) == MART.names for item in items)

    def parse_field(name, value):
        if name.startswith("period"):
            return datetime.strptime(value, "%Y-%m-%dT%H:%M:%S")
        is_non_finite = name.startswith("avg") and value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return float(value) if is_non_finite else value

    return [[parse_field(*field) for field in item.items()] for item in items]


def test_row_limit_drops_oldest_rows_and_breaks_ties_by_device(busy):
    report = reporting.read_report(busy, "a").collect()
    assert [(row.row_no, row.period_start, row.prosthesis_id) for row in report] == [
        (n + 1, START + (HOURS - 1 - n // 2) * HOUR, f"p{n % 2 + 1}")
        for n in range(REPORT_LIMIT)
    ]


@pytest.mark.parametrize(
    ("start", "end", "hours"),
    [
        (None, "2024-01-01 02:00", [0, 1]),
        ("2024-01-01 00:30", "2024-01-01 03:59", [1, 2]),
        ("2024-01-01T04:00+03:00", "2023-12-31T22:00-04:00", [1]),
        ("2024-01-01 02:00", "2024-01-01 01:00", []),
    ],
)
def test_time_bounds_select_full_hours_and_apply_before_row_limit(
    busy, start, end, hours
):
    report_df = reporting.read_report(busy, "a", start, end)
    assert (
        values(report_df.select("period_start").distinct(), hour("period_start"))
        == hours
    )


def test_user_id_is_safe_from_sql_injection(busy):
    assert reporting.read_report(busy, "a' or ''='").isEmpty()


@pytest.mark.parametrize(
    "arguments",
    [{"user_id": ""}, {"user_id": None}, {"start": "soon"}, {"report_format": "pdf"}],
    ids=str,
)
def test_export_rejects_invalid_arguments(busy, tmp_path, arguments):
    with pytest.raises(ValueError):
        reporting.export_report(
            busy, **{"user_id": "a", "folder": str(tmp_path), **arguments}
        )
    assert not any(tmp_path.iterdir())


def test_bulk_reports_match_single_user_reports(busy, split_hot_keys):
    expected = [
        row for user in "ab" for row in reporting.read_report(busy, user).collect()
    ]
    assert sorted(build_all_reports(busy.mart.read()).collect()) == sorted(expected)


@pytest.mark.parametrize("limit", [1, 4, 5])
def test_pruning_old_hours_preserves_rows_within_limit(busy, split_hot_keys, limit):
    expected = [
        (n + 1, START + (HOURS - 1 - n // 2) * HOUR, f"p{n % 2 + 1}")
        for n in range(limit)
    ]
    mart_df = busy.mart.read()
    for report_df in (
        build_user_report(mart_df, "a", limit=limit),
        build_all_reports(mart_df, limit=limit),
    ):
        user_report_df = report_df.filter("user_id = 'a'")
        assert (
            values(user_report_df, "row_no", "period_start", "prosthesis_id")
            == expected
        )


def test_bulk_reports_can_be_filtered_by_period(busy):
    period = Period.between("2024-01-01 00:30", "2024-01-01 03:30")
    expected = reporting.read_report(busy, "a", period.start, period.end).collect()
    assert sorted(reporting.publish_all_reports(busy, period).collect()) == expected


def test_page_index_covers_rows_beyond_report_limit(busy, split_hot_keys):
    pages_df = build_page_index(busy.mart.read())
    assert values(
        pages_df, "user_id", "page_no", "row_count", "first_period_start"
    ) == [
        ("a", 1, 5000, START + (HOURS - 1) * HOUR),
        ("a", 2, 200, START + 99 * HOUR),
        ("b", 1, 1, START),
    ]


def test_batched_requests_match_individual_reports(spark, busy, split_hot_keys):
    periods = [
        (None, None),
        (None, START + 2550.5 * HOUR),
        (START + 63.5 * HOUR, START + 200 * HOUR),
    ]
    # Synthetic claims with the user ID under a custom claim name.
    request_rows = [('{"wearer.id": "a"}', *period, None) for period in periods]
    request_rows += [
        ('{"preferred_username": "a"}', None, None, None),
        ('{"wearer.id": "a"}', None, None, ""),
    ]
    requests_df = create_literal_df(
        spark, [(i, START, *row) for i, row in enumerate(request_rows)], REPORT_REQUESTS
    )

    assert sorted(
        reporting.answer_requests(busy, requests_df, claim="wearer.id").collect()
    ) == [
        (request_id, *row)
        for request_id, period in enumerate(periods)
        for row in reporting.read_report(busy, "a", *period).collect()
    ]
    rejected = values(
        busy.published(reporting.REJECTED_REQUESTS_TABLE), "request_id", "reason"
    )
    assert rejected == [(3, "no user claim"), (4, "unknown format")]
    audit_df = get_request_outcomes(
        with_report_offsets(
            validate_requests(requests_df, "wearer.id"), busy.mart.read()
        )
    )
    assert values(audit_df.filter("truncated"), "request_id", "matching_rows") == [
        (0, 5200),
        (1, 5100),
    ]


def test_user_id_extraction_requires_claims_to_be_single_json_object(spark):
    # Synthetic claims, most of them intentionally invalid.
    expected_user_by_claims = {
        '{"preferred_username":"u-2"},null] junk': None,
        '{"preferred_username":"u-2"},{"preferred_username":"x"}]': None,
        '{"preferred_username":"u-2"} {}': None,
        '[{"preferred_username":"u-2"}]': None,
        '{"preferred_username":NaN}': None,
        '{"preferred_username":0.0}': None,
        ' {"preferred_username":"u-2"}\n': "u-2",
        '{"preferred_username":1.0}': "1.0",
        '{"preferred_username":1.50}': "1.5",
        '{"preferred_username":100}': "100",
        '{"preferred_username":100.0}': "100.0",
    }
    request_rows = [
        (i, START, claims, None, None, None)
        for i, claims in enumerate(expected_user_by_claims)
    ]
    validated_rows = validate_requests(
        create_literal_df(spark, request_rows, REPORT_REQUESTS)
    ).collect()
    assert [(row.user_id, row.status) for row in validated_rows] == [
        (user, 200 if user else 401) for user in expected_user_by_claims.values()
    ]


def test_empty_reports_export_as_valid_documents(busy, tmp_path):
    for report_format in ("csv", "json"):
        reporting.export_report(
            busy, 'no "one"', str(tmp_path), report_format=report_format
        )
    assert (tmp_path / "report.csv").read_text() == ",".join(MART.names) + "\n"
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "user_id": 'no "one"',
        "items": [],
    }


def test_export_does_not_overwrite_existing_file(busy, tmp_path):
    (tmp_path / "report.json").write_text("mine")
    with pytest.raises(FileExistsError):
        reporting.export_report(busy, "b", str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["mine"]
    assert reporting.export_report(busy, "b", str(tmp_path), name="new").endswith(
        "/new.json"
    )


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text(' ,"\\\n\r\t#aЯ\U0001f9be', max_size=6),
        min_size=80,
        max_size=80,
        unique=True,
    )
)
def test_special_characters_round_trip_through_csv_and_json(
    spark, warehouse, tmp_path_factory, names
):
    warehouse = replace(warehouse, root=str(tmp_path_factory.mktemp("export")))
    devices = [f"p{i:02d}" for i in range(len(names))]
    customers_df = make_customers_df(
        spark,
        [
            customer("a", *device_and_name)
            for device_and_name in zip(devices, names, strict=True)
        ],
    )
    events_df = make_events_df(
        spark, [make_event("2024-03-10 02:30", "a", d, signal=1 / 3) for d in devices]
    )
    backfill(warehouse.mart, events_df, customers_df)
    report = reporting.read_report(warehouse, "a").collect()
    assert [row.crm_client_name for row in report] == names

    csv_path = reporting.export_report(
        warehouse, "a", warehouse.root, report_format="csv"
    )
    expected = io.StringIO()
    csv.writer(expected, lineterminator="\n").writerows(
        [MART.names, *(row[1:] for row in report)]
    )
    assert Path(csv_path).read_bytes().decode() == expected.getvalue()
    assert read_csv_report(spark, csv_path).collect() == report

    json_path = reporting.export_report(warehouse, "a", warehouse.root)
    assert parse_json(Path(json_path).read_bytes()) == [list(row[1:]) for row in report]
    assert read_json_report(spark, json_path).collect() == [
        ("a", *row) for row in report
    ]


@pytest.mark.parametrize(
    ("query", "parse"), [(bulk_csv_reports, parse_csv), (bulk_json_reports, parse_json)]
)
def test_bulk_documents_match_expected_report_per_customer(
    spark, data_dir, query, parse
):
    crm_users = run_sql(
        "SELECT DISTINCT user_id FROM crm_users WHERE user_id <> ''", data_dir
    )
    expected = {user: [] for user in crm_users["user_id"].to_pylist()}
    for row in run_sql(f"{ALL_USER_REPORTS_SQL} ORDER BY row_no", data_dir).to_pylist():
        approx_means = {
            k: pytest.approx(v, 1e-9, nan_ok=True) for k, v in row.items() if "avg" in k
        }
        expected.get(row["user_id"], []).append(
            [(row | approx_means)[name] for name in MART.names]
        )

    documents = query(spark, data_dir).collect()
    assert sorted(document.user_id for document in documents) == sorted(expected)
    for user_id, row_count, body in documents:
        assert parse(body) == expected[user_id]
        assert row_count == len(expected[user_id])


def test_fetch_document_reads_single_file(spark, busy):
    reporting.publish_documents(
        busy, make_customers_df(spark, [customer(u) for u in "abc"]), "json"
    )
    # The reader may use a different shuffle partition count than the writer.
    reader = replace(busy, spark=spark.newSession())
    reader.spark.conf.set("spark.sql.shuffle.partitions", "3")
    for user, row_count in {"a": REPORT_LIMIT, "b": 1, "c": 0}.items():
        document_df = reporting.fetch_document(reader, user, "json")
        (document,) = document_df.collect()
        assert (json.loads(document.body)["user_id"], document.row_count) == (
            user,
            row_count,
        )
        assert len(document_df.inputFiles()) == 1
    assert reporting.fetch_document(reader, "nobody", "json").isEmpty()
