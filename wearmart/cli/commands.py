"""Shared CLI components: command registration, common options and the run context."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from wearmart.functions.claims import USER_CLAIM
from wearmart.periods import HOUR, Period, to_utc
from wearmart.rules import Rules
from wearmart.sources.databases import DatabaseSources, DatabaseTable
from wearmart.sources.files import FileSources, Sources
from wearmart.sources.warehouse import MART, WarehouseSources, Warehouse


class Option:
    """A command-line argument and its ``argparse`` settings."""

    def __init__(self, flag: str, **settings: Any) -> None:
        self.flag = flag
        self.settings = settings


def time_option(flag: str, description: str, required: bool = False) -> Option:
    """Build an option that parses an ISO 8601 timestamp."""
    help_text = f"{description}; UTC unless it has an offset"
    return Option(flag, type=to_utc, metavar="TIME", required=required, help=help_text)


WAREHOUSE_OPTIONS = (
    Option("--warehouse", required=True, help="folder of the stored tables"),
    Option("--mart", default=MART, help="name of the mart"),
    Option(
        "--null-text",
        default=Rules.null_text,
        help="spelling of a missing email or country",
    ),
    Option(
        "--low-battery",
        type=int,
        default=Rules.low_battery,
        help="levels below this are low",
    ),
    Option(
        "--report-limit",
        type=int,
        default=Rules.report_limit,
        help="most rows of a report",
    ),
)
SOURCES_OPTION = Option(
    "--sources",
    help="folder of source tables, or .json file of databases; by default the stored tables",
)
SOURCE_FILES_OPTION = Option("--sources", required=True, help="folder of source tables")
DATABASES_OPTION = Option(
    "--databases", required=True, help=".json file that describes the databases"
)
RANGE_OPTIONS = (
    time_option("--start", "start of the range"),
    time_option("--end", "end of the range"),
)
BOUNDED_RANGE_OPTIONS = (
    time_option("--start", "start of the range", required=True),
    time_option("--end", "end of the range", required=True),
)
HOUR_OPTION = time_option(
    "--hour", "start of the hour, by default of the last one that has ended"
)
OUT_OPTION = Option("--out", required=True, help="folder to write to")
CLAIM_OPTION = Option(
    "--claim", default=USER_CLAIM, help="claim that holds the user id"
)


@dataclass(frozen=True)
class Run:
    """The Spark session, parsed options and derived resources for one CLI invocation."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse configured by the CLI options."""
        options = self.options
        rules = Rules(options.null_text, options.low_battery, options.report_limit)
        return Warehouse(self.spark, options.warehouse, options.mart, rules)

    @property
    def files(self) -> FileSources:
        """The file-based source tables under ``--sources``."""
        return FileSources(self.spark, self.options.sources)

    @property
    def sources(self) -> Sources:
        """The event and customer sources, backed by files, databases or the warehouse."""
        source_path = self.options.sources
        if source_path is None:
            return WarehouseSources(self.warehouse)
        if source_path.endswith(".json"):
            tables = (
                load_database_table(source_path, role)
                for role in ("events", "customers")
            )
            return DatabaseSources(self.spark, *tables)
        return self.files

    @property
    def period(self) -> Period:
        """The time range from ``--start`` to ``--end``."""
        return Period(self.options.start, self.options.end)

    @property
    def hour(self) -> Period:
        """The hour set by ``--hour``, defaulting to the last completed hour."""
        current_hour = datetime.now(UTC).replace(minute=0, second=0, microsecond=0)
        return Period.hour(self.options.hour or current_hour - HOUR)


Action = Callable[[Run], None]


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its action's name and docstring.

    An exclusive command requires exclusive write access to the warehouse.
    """

    action: Action
    options: Sequence[Option]
    is_exclusive: bool

    @property
    def name(self) -> str:
        """The subcommand name: the action's function name in kebab case."""
        return self.action.__name__.replace("_", "-")

    @property
    def purpose(self) -> str:
        """The help text, taken from the action's docstring."""
        return inspect.getdoc(self.action)


class CommandGroup(list[Command]):
    """A registry of related commands."""

    def add(
        self, *options: Option, exclusive: bool = False
    ) -> Callable[[Action], Action]:
        """Return a decorator that registers a function as a command."""

        def register(action: Action) -> Action:
            self.append(Command(action, options, exclusive))
            return action

        return register


def load_database_table(path: str, role: str) -> DatabaseTable:
    """Load the ``events``, ``customers`` or ``mart`` table definition from a JSON config file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if role not in config:
        raise SystemExit(f"{path} describes no database for {role!r}")
    return DatabaseTable(**config[role])
