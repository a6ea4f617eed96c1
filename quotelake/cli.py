"""Load, maintain and query a data lake of daily cryptocurrency market data.

All write commands are safe to rerun after a failure. A command that aborts exits with status 1.
"""

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quotelake import catalog
from quotelake.errors import LakeError
from quotelake.functions.instants import now
from quotelake.plans import (
    bronze,
    corrections,
    daily,
    gold,
    imports,
    repairs,
    requests,
    saved_responses,
)
from quotelake.plans.lake import REJECTED_LOADS, Lake
from quotelake.schemas import QUOTE_CURRENCY
from quotelake.session import build_session, scratch_folder
from quotelake.sources.folders import temporary_folder
from quotelake.sources.inputs import BATCH_BYTES, read_input, read_responses
from quotelake.sources.response_files import read_dated_files

log = logging.getLogger(__name__)


def _get_session(args: Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _open_lake(args: Namespace) -> Lake:
    return Lake.open(_get_session(args), args.lake)


def _read_fetch_inputs(lake: Lake, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_responses(lake.spark, data_dir), read_input(
        lake.spark, data_dir, "fetch_log"
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _create(args: Namespace) -> None:
    """Create the silver and gold tables if they do not exist."""
    Lake(_get_session(args), args.lake, args.large).create_tables(
        args.silver_from, args.gold_from
    )


def _daily(args: Namespace) -> None:
    """Ingest one logical date's responses into bronze, load them into silver and update gold."""
    lake = _open_lake(args)
    print(daily.run_daily(lake, *_read_fetch_inputs(lake, args.inputs), args.date))


def _catch_up(args: Namespace) -> None:
    """Run the daily job for a date range (all dates by default)."""
    lake = _open_lake(args)
    print(
        daily.run_backfill(
            lake, *_read_fetch_inputs(lake, args.inputs), args.first, args.last
        )
    )


def _import_files(args: Namespace) -> None:
    """Import response files from dt=YYYY-MM-DD partition directories and update gold."""
    lake = _open_lake(args)
    file_names = args.payload_name, args.metadata_name
    with temporary_folder(
        lake.spark, scratch_folder(lake.spark, "staging")
    ) as staging_dir:
        folders = read_dated_files(
            lake.spark, args.root, *file_names, args.watchlist_id, staging_dir
        )
        print(
            imports.import_folders(
                lake,
                folders.filter(daily.date_range_predicate(args.first, args.last)),
                now(),
            )
        )
    gold.update_gold(lake, now())


def _replay(args: Namespace) -> None:
    """Run the daily job from a saved response file instead of a fetch."""
    print(
        saved_responses.run_daily_from_file(
            _open_lake(args), args.file, args.date, args.coins, args.watchlist_id
        )
    )


def _rebuild(args: Namespace) -> None:
    """Load all of bronze into silver and recompute gold."""
    print(daily.rebuild(_open_lake(args)))


def _correct(args: Namespace) -> None:
    """Upsert pending correction loads into silver and update gold."""
    lake = _open_lake(args).create_tables()
    print(
        corrections.apply_loads(
            lake, read_input(lake.spark, args.inputs, "market_loads"), args.last_wins
        )
    )
    gold.update_gold(lake, now())


def _withdraw(args: Namespace) -> None:
    """Roll back applied loads: restore overwritten rows, delete rows that came only from them, and repair gold."""
    lake = _open_lake(args)
    loads, baseline = (
        read_input(lake.spark, args.inputs, name)
        for name in ("market_loads", "daily_market")
    )
    applied = corrections.accepted_rows(loads, lake.table(REJECTED_LOADS).read())
    print(
        repairs.withdraw_loads(
            lake,
            applied,
            loads.filter(loads.load_id.isin(args.load_ids)),
            baseline,
            now(),
        )
    )


def _backfill(args: Namespace) -> None:
    """Backfill missing dates and invalid prices in silver from polled quotes, and update gold."""
    lake = _open_lake(args).create_tables()
    print(
        repairs.backfill_holes(
            lake, read_input(lake.spark, args.inputs, "market_records"), now()
        )
    )


def _gold(args: Namespace) -> None:
    """Refresh gold from silver."""
    lake = _open_lake(args).create_tables()
    print(
        f"{(gold.recompute_gold if args.full else gold.update_gold)(lake, now())} gold rows written"
    )


def _manifest(args: Namespace) -> None:
    """Rebuild the manifest from the fetch log for a date range (all dates by default)."""
    lake = _open_lake(args)
    fetch_log = read_input(lake.spark, args.inputs, "fetch_log")
    bronze.write_manifest(
        lake, fetch_log.filter(daily.date_range_predicate(args.first, args.last))
    )


def _quarantine(args: Namespace) -> None:
    """Quarantine the bronze payload elements that are skipped during cleaning."""
    lake = _open_lake(args)
    print(
        f"{bronze.quarantine_skipped_elements(lake, lake.bronze.read(args.dates))} elements quarantined"
    )


def _stream(args: Namespace) -> None:
    """Stream new files from the input tables, resuming from the last checkpoint."""
    catalog.start(
        _open_lake(args), args.name, args.inputs, args.every, args.batch_bytes
    ).awaitTermination()


def _query(args: Namespace) -> None:
    """Run a named query on a directory of input tables."""
    _write_or_show(catalog.QUERIES[args.name](_get_session(args), args.inputs), args)


def _list(_args: Namespace) -> None:
    """List the named queries."""
    for name, query in catalog.QUERIES.items():
        print(f"{name:<30} {inspect.getdoc(query).splitlines()[0]}")


def _markets(args: Namespace) -> None:
    """Show the current records for the given coins, ordered by market cap descending."""
    records = read_input(_get_session(args), args.inputs, "market_records")
    _write_or_show(
        requests.handle_request(
            records, args.coins, args.currency, args.page, args.per_page
        ),
        args,
    )


def _sql(args: Namespace) -> None:
    """Run Spark SQL against the lake's tables, such as silver and gold."""
    lake = _open_lake(args)
    catalog.register_views(lake)
    _write_or_show(lake.spark.sql(args.statement), args)


def _superseded(args: Namespace) -> None:
    """List directories and files that are no longer referenced by any table, without deleting them."""
    for table in catalog.list_existing_tables(_open_lake(args)):
        for path in table.superseded():
            print(path)


def _parse_conf_entry(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    """Build the parent parsers for options shared by multiple subcommands."""
    groups = {
        name: ArgumentParser(add_help=False)
        for name in ("spark", "lake", "inputs", "date", "range", "result")
    }
    groups["spark"].add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    groups["spark"].add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    groups["lake"].add_argument("--lake", required=True, help="the folder of the lake")
    groups["inputs"].add_argument(
        "--inputs", required=True, help="the folder of the input tables"
    )
    groups["date"].add_argument(
        "--date", type=date.fromisoformat, required=True, help="the logical date"
    )
    groups["range"].add_argument(
        "--first", type=date.fromisoformat, help="the first logical date"
    )
    groups["range"].add_argument(
        "--last", type=date.fromisoformat, help="the last logical date"
    )
    groups["result"].add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    groups["result"].add_argument(
        "--rows", type=int, default=20, help="the rows to show without --output"
    )
    return groups


def build_parser() -> ArgumentParser:
    """Build the CLI argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(
        "quotelake",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable[[Namespace], None], *groups: str
    ) -> Callable:
        parents = [parent_parsers[group] for group in (*groups, "spark")]
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("create", _create, "lake")
    add_arg(
        "--silver-from",
        help="existing Parquet data that silver starts from; it is read in place",
    )
    add_arg("--gold-from", help="the same for gold")
    add_arg(
        "--large",
        action="store_true",
        help="partition by day instead of by month, and compress raw documents",
    )

    add_command("daily", _daily, "lake", "inputs", "date")
    add_command("catch-up", _catch_up, "lake", "inputs", "range")

    add_arg = add_command("import-files", _import_files, "lake", "range")
    add_arg(
        "root",
        help="the folder that holds the date folders, or watchlist_id=N folders that do",
    )
    add_arg(
        "--payload-name",
        default=imports.PAYLOAD_NAME,
        help="the file name of a response",
    )
    add_arg(
        "--metadata-name",
        default=imports.METADATA_NAME,
        help="the file name of its request metadata",
    )
    add_arg(
        "--watchlist-id",
        type=int,
        default=0,
        help="the watchlist to file the responses under",
    )

    add_arg = add_command("replay", _replay, "lake", "date")
    add_arg("file", help="the saved response")
    add_arg(
        "--coins",
        nargs="+",
        required=True,
        help="the ids asked for; all records of the file are taken",
    )
    add_arg(
        "--watchlist-id",
        type=int,
        default=0,
        help="the watchlist to file the response under",
    )

    add_command("rebuild", _rebuild, "lake")

    add_arg = add_command("correct", _correct, "lake", "inputs")
    add_arg(
        "--last-wins",
        action="store_true",
        help="take the last row of a key that a load repeats",
    )

    add_arg = add_command("withdraw", _withdraw, "lake", "inputs")
    add_arg(
        "load_ids",
        nargs="+",
        type=int,
        help="the loads to undo; daily_market must be silver before all loads",
    )

    add_command("backfill", _backfill, "lake", "inputs")

    add_arg = add_command("gold", _gold, "lake")
    add_arg(
        "--full",
        action="store_true",
        help="recompute all history, not only what changed",
    )

    add_command("manifest", _manifest, "lake", "inputs", "range")

    add_arg = add_command("quarantine", _quarantine, "lake")
    add_arg(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="the logical dates, by default all",
    )

    add_arg = add_command("stream", _stream, "lake", "inputs")
    add_arg("name", choices=catalog.STREAMS)
    add_arg(
        "--every",
        help='keep running at an interval such as "5 minutes"; else take what waits and end',
    )
    add_arg(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most input that one batch takes",
    )

    add_arg = add_command("query", _query, "inputs", "result")
    add_arg(
        "name",
        choices=catalog.QUERIES,
        metavar="NAME",
        help="one of the names that the list command shows",
    )

    add_command("list", _list)

    add_arg = add_command("markets", _markets, "inputs", "result")
    add_arg("coins", nargs="+", help="coin ids")
    add_arg("--currency", default=QUOTE_CURRENCY)
    add_arg("--page", type=int, default=1)
    add_arg("--per-page", type=int, help="by default one page holds all")

    add_arg = add_command("sql", _sql, "lake", "result")
    add_arg("statement")

    add_command("superseded", _superseded, "lake")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    try:
        args.run(args)
    except (LakeError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
