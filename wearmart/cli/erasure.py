"""Command for erasing former customers' data."""

from wearmart.cli.commands import SOURCES_OPTION, WAREHOUSE_OPTIONS, CommandGroup, Run
from wearmart.plans.erasure import erase_departed_users

commands = CommandGroup()


@commands.add(*WAREHOUSE_OPTIONS, SOURCES_OPTION, exclusive=True)
def erase_departed(run: Run) -> None:
    """Erase data for users who are no longer in the customer table."""
    customers_df = run.sources.customers()
    if customers_df.isEmpty():
        raise SystemExit("the customer table is empty, so every user would be erased")
    erase_departed_users(run.warehouse, customers_df)
