"""Command-line interface: ``python -m deedmart COMMAND ...``.

A command's arguments are derived from its function signature in ``commands``: parameters without a
default become positional arguments and the rest become options.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deedmart import commands
from deedmart.operators.star import ATTRIBUTES
from deedmart.plans.validate import QualityGateError
from deedmart.queries import available_queries
from deedmart.runtime import scratch_scope

log = logging.getLogger("deedmart")

COMMANDS = {
    "inspect": commands.inspect_exports,
    "restore": commands.restore,
    "load-raw": commands.load_raw,
    "load-staging": commands.load_staging,
    "build": commands.build_warehouse,
    "refresh": commands.refresh_warehouse,
    "validate": commands.validate_warehouse,
    "run": commands.run_chain,
    "end-to-end": commands.end_to_end,
    "add-column": commands.add_column,
    "add-member-column": commands.add_member_column,
    "widen-fingerprint": commands.widen_fingerprint,
    "repair": commands.repair,
    "adopt": commands.adopt,
    "compact": commands.compact,
    "publish": commands.publish,
    "summarise": commands.summarise,
    "runs": commands.show_runs,
    "profile": commands.profile_staging,
    "diagnose": commands.diagnose,
    "report": commands.report,
    "query": commands.run_query,
    "stream-load": commands.stream_load,
    "stream-refresh": commands.stream_refresh,
    "stream-daily-kpis": commands.stream_daily_kpis,
    "stream-quality": commands.stream_quality,
    "stream-unknown-members": commands.stream_unknown_members,
}

_ARGUMENTS = {
    "source": {"help": "a CSV export file, or a folder of them (plain or compressed)"},
    "zone": {
        "help": "the folder that holds the loaded table, its quarantine and its load history"
    },
    "staging": {
        "help": "a zone filled by load-staging, or a Parquet table of staged rows"
    },
    "warehouse": {"help": "the warehouse's folder"},
    "arrivals": {"help": "the folder in which Parquet files of staged rows arrive"},
    "folder": {"help": "the folder for this job's results"},
    "data_dir": {"help": "a folder that holds each table as NAME.parquet"},
    "column": {"help": "the name of the new column"},
    "extra_columns": {
        "nargs": "+",
        "help": "names for fields that follow the standard 22",
    },
    "by_header": {
        "action": "store_true",
        "help": "take fields by their names, not by position",
    },
    "identifying": {
        "action": "store_true",
        "help": "let the column tell line items apart",
    },
    "dimension": {"choices": commands.DIMENSIONS_BY_NAME},
    "filled_from": {"help": "the staged column whose commonest value each member gets"},
    "file_bytes": {
        "type": int,
        "help": "the size of file to aim at (default: %(default)s)",
    },
    "delivered_by": {
        "help": "the column that tells deliveries apart (default: %(default)s)"
    },
    "identity": {"nargs": "+", "help": "the export columns that identify a line item"},
    "schema": {"help": "the catalog schema (default: %(default)s)"},
    "dry_run": {"action": "store_true", "help": "only count what would be inserted"},
    "daily": {"action": "store_true", "help": "one row per day instead of per run"},
    "profile": {"choices": commands.PROFILES},
    "diagnosis": {"choices": commands.DIAGNOSES},
    "query": {
        "choices": available_queries(),
        "metavar": "query",
        "help": "one of those below",
    },
    "by": {
        "nargs": "*",
        "choices": ATTRIBUTES,
        "metavar": "ATTRIBUTE",
        "help": "%(choices)s",
    },
    "choose": {"nargs": "+", "metavar": "ATTRIBUTE=VALUE", "help": "slicer choices"},
    "grants": {"help": "a Parquet table of principal and area_id"},
    "login": {"help": "the user whose grants apply"},
    "batch_bytes": {
        "type": int,
        "help": "cut a backlog into batches of about this many bytes",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="deedmart")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            settings = _ARGUMENTS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **settings)
            else:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(option, default=parameter.default, **settings)
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many result rows to print"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )

    query_help = (
        f"{name}\n    {query.__doc__}" for name, query in available_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(query_help)
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 for a missing input or a failed check."""
    arguments = vars(build_parser().parse_args(argv))
    name, num_rows, output_path = (
        arguments.pop(key) for key in ("command", "rows", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"deedmart {name}").getOrCreate()
    try:
        with scratch_scope(spark):
            result = COMMANDS[name](spark, **arguments)
            if isinstance(result, dict):
                for title, report_df in result.items():
                    print(title)
                    _output_result(
                        report_df, num_rows, output_path and f"{output_path}/{title}"
                    )
            elif result is not None:
                _output_result(result, num_rows, output_path)
    except (FileNotFoundError, QualityGateError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _output_result(
    result_df: DataFrame, num_rows: int, output_path: str | None
) -> None:
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)
