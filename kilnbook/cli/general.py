"""CLI commands for running queries and maintaining file-based tables."""

import inspect

from kilnbook.cli.invocation import CommandGroup, Invocation
from kilnbook.queries.catalog import available_queries
from kilnbook.sources.folder_table import FileTable

commands = CommandGroup()


@commands.add()
def queries(_: Invocation) -> None:
    """List the queries."""
    for name, query_fn in available_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn)}")


@commands.add("query", "--data", "--output")
def query(call: Invocation) -> None:
    """Run a report or dry-run a job against a data directory."""
    call.deliver(call.options.query(call.spark, call.options.data))


@commands.add("--table", "--output")
def read(call: Invocation) -> None:
    """Read the current rows from any job's output directory."""
    call.deliver(FileTable(call.spark, call.options.table).read())


@commands.add("--table")
def compact(call: Invocation) -> None:
    """Compact a file-based table into fewer files. No other job may write to it concurrently."""
    table = FileTable(call.spark, call.options.table)
    table.replace(table.read(), gather=True)


@commands.add("--table")
def folders(call: Invocation) -> None:
    """List the directories that contain a table's current data files, for external readers."""
    table = FileTable(call.spark, call.options.table)
    snapshot = table.latest()
    for partition in sorted(snapshot.spans):
        for path in table.folders_of(snapshot, partition):
            print(path)
