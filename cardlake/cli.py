"""Command-line interface with one subcommand per job, plus `query` for reports and audits."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardlake import __version__
from cardlake.dataset import Snapshot
from cardlake.errors import CardlakeError
from cardlake.incremental.cards import apply_card_updates, initialize_card_table
from cardlake.incremental.compaction import TARGET_FILE_BYTES, compact
from cardlake.incremental.gold import refresh_gold
from cardlake.incremental.labels import apply_labels
from cardlake.lake import Lake, read_feed
from cardlake.layers.feeds import CARDS, LABELS, TRANSACTIONS
from cardlake.layers.runs import Run
from cardlake.models.fraud import score_with_saved_model
from cardlake.plans.gold import (
    GOLD_TABLE,
    build_customer_gold,
    build_gold,
    publish_card_report,
)
from cardlake.plans.lakehouse import run_lakehouse
from cardlake.plans.outcomes import read_outcomes, recorded
from cardlake.plans.registration import register_lake
from cardlake.plans.silver import labels_to_silver, raw_to_silver
from cardlake.queries import AREAS, QUERIES
from cardlake.session import build_session
from cardlake.sources.csv_folders import reporting_header_errors
from cardlake.streaming.layers import start_gold_stream, start_silver_stream

log = logging.getLogger(__name__)

_BYTES_PER_MB = 1024 * 1024


def _unpack(spark: SparkSession, snapshot: str, lake: str) -> None:
    """Unpack a Parquet snapshot into the bronze layer of a new lake."""
    Snapshot(spark, snapshot).unpack(Lake(spark, lake))


def _run(spark: SparkSession, lake: str, database: str, resume: bool) -> None:
    """Run every stage: silver, labels, gold, the catalog and the card report."""
    run_lakehouse(Lake(spark, lake), database, resume)


def _raw_to_silver(spark: SparkSession, **options) -> None:
    """Load the three CSV feeds and the categories into silver, quarantining invalid rows."""
    print(*raw_to_silver(spark, **options), sep="\n")


def _labels_to_silver(spark: SparkSession, source: str, target: str, run: Run) -> None:
    """Load a folder of fraud label documents into silver."""
    print(*labels_to_silver(spark, source, target, run), sep="\n")


def _silver_to_gold(spark: SparkSession, lake: str, customers: bool) -> None:
    """Build gold from the stored silver tables."""
    data_lake = Lake(spark, lake)
    build_gold(data_lake, data_lake.gold)
    if customers:
        build_customer_gold(data_lake, data_lake.customer_gold)


def _register(spark: SparkSession, lake: str, database: str) -> None:
    """Register or refresh the bronze, silver and gold folders in the catalog."""
    data_lake = Lake(spark, lake)
    for table, columns in register_lake(data_lake.catalog(database), data_lake).items():
        print(table, *sorted(set(columns.values())))


def _publish_report(spark: SparkSession, lake: str, database: str) -> None:
    """Create or replace the card report table from the current gold table."""
    data_lake = Lake(spark, lake)
    catalog = data_lake.catalog(database)
    catalog.register_table(GOLD_TABLE, data_lake.gold)
    publish_card_report(catalog, data_lake.card_report_folder)


def _follow(spark: SparkSession, lake: str, every: str | None) -> None:
    """Merge new transaction files into silver, once or continuously."""
    start_silver_stream(Lake(spark, lake), every).awaitTermination()


def _follow_gold(spark: SparkSession, lake: str, every: str | None) -> None:
    """Propagate rows changed by silver merges to gold, once or continuously."""
    start_gold_stream(Lake(spark, lake), every).awaitTermination()


def _apply_labels(spark: SparkSession, lake: str, source: str) -> None:
    """Merge a folder of newly delivered labels into silver and gold."""
    data_lake = Lake(spark, lake)
    changes = apply_labels(
        data_lake.silver(LABELS), data_lake.gold, read_feed(spark, LABELS, source)
    )
    print(f"{changes.count()} flags changed")


def _apply_card_updates(spark: SparkSession, lake: str, source: str) -> None:
    """Merge a folder of weekly card extracts into the current cards table used by later gold builds."""
    data_lake = Lake(spark, lake)
    table = data_lake.current_cards
    table.prepare()
    if not table.has_files():
        initialize_card_table(
            table, data_lake.silver(CARDS).read().select(*CARDS.columns)
        )
    with reporting_header_errors(source):
        apply_card_updates(table, read_feed(spark, CARDS, source))


def _refresh_gold(spark: SparkSession, lake: str) -> None:
    """Rebuild only the monthly gold partitions whose silver transactions have changed."""
    print(f"{len(refresh_gold(Lake(spark, lake)))} months rebuilt")


def _compact(spark: SparkSession, lake: str, megabytes: int) -> None:
    """Compact small files in the silver transactions table."""
    months = compact(
        Lake(spark, lake).silver(TRANSACTIONS),
        TRANSACTIONS.key,
        megabytes * _BYTES_PER_MB,
    )
    print(f"{len(months)} months compacted")


def _query(
    spark: SparkSession,
    name: str,
    folder: str,
    parameter: list[str],
    output: str | None,
) -> None:
    """Run a report, audit or model on a lake or a snapshot."""
    _write_or_show(
        QUERIES[name](
            spark,
            folder,
            **dict(
                _parse_query_parameter(name, assignment) for assignment in parameter
            ),
        ),
        output,
    )


def _sql(
    spark: SparkSession, lake: str, statement: str, database: str, output: str | None
) -> None:
    """Run a SQL statement against the lake's catalog tables, such as gold_fraud_analytics."""
    data_lake = Lake(spark, lake)
    register_lake(data_lake.catalog(database), data_lake)
    spark.catalog.setCurrentDatabase(database)
    _write_or_show(spark.sql(statement), output)


def _score(
    spark: SparkSession,
    folder: str,
    model: str | None,
    since: date | None,
    output: str | None,
) -> None:
    """Score the transactions of a lake or a snapshot with a saved fraud model."""
    _write_or_show(score_with_saved_model(spark, folder, model, since), output)


def _history(spark: SparkSession, lake: str, output: str | None) -> None:
    """Show the status and timestamps of a lake's job runs, most recent first."""
    _write_or_show(
        read_outcomes(spark, Lake(spark, lake).job_history_folder).orderBy(
            "started", ascending=False
        ),
        output,
    )


def _parse_query_parameter(query_name: str, assignment: str) -> tuple[str, object]:
    """Parse a `name=value` query argument, inferring its type from the parameter's default."""
    name, _, raw_value = assignment.partition("=")
    defaults = {
        key: param.default
        for key, param in list(
            inspect.signature(QUERIES[query_name]).parameters.items()
        )[2:]
    }
    if name not in defaults:
        raise CardlakeError(
            f"{query_name} has no parameter '{name}'; it has {', '.join(defaults) or 'none'}"
        )
    return name, {date: date.fromisoformat, int: int}.get(type(defaults[name]), str)(
        raw_value
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


_OPTIONS = {
    "name": {"choices": QUERIES, "metavar": "name"},
    "--database": {"default": "cardlake", "help": "the catalog database of the tables"},
    "--resume": {
        "action": "store_true",
        "help": "start at the stage in which the last run stopped",
    },
    "--customers": {
        "action": "store_true",
        "help": "also build the table with client attributes",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--megabytes": {
        "type": int,
        "default": TARGET_FILE_BYTES // _BYTES_PER_MB,
        "help": "the target file size",
    },
    "--parameter": {
        "action": "append",
        "default": [],
        "help": "an argument of the query, such as cutoff=2023-10-01",
    },
    "--model": {"help": "the folder of a saved model, instead of the one saved last"},
    "--since": {"type": date.fromisoformat, "help": "the first day to score"},
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
}
_COMMANDS: dict[str, tuple[Callable, str]] = {
    "unpack": (_unpack, "snapshot lake"),
    "run": (_run, "lake --database --resume"),
    "raw-to-silver": (
        _raw_to_silver,
        "transactions cards users categories silver_base quarantine_base",
    ),
    "labels-to-silver": (_labels_to_silver, "source target"),
    "silver-to-gold": (_silver_to_gold, "lake --customers"),
    "register": (_register, "lake --database"),
    "publish-report": (_publish_report, "lake --database"),
    "follow": (_follow, "lake --every"),
    "follow-gold": (_follow_gold, "lake --every"),
    "apply-labels": (_apply_labels, "lake source"),
    "apply-card-updates": (_apply_card_updates, "lake source"),
    "refresh-gold": (_refresh_gold, "lake"),
    "compact": (_compact, "lake --megabytes"),
    "query": (_query, "name folder --parameter --output"),
    "sql": (_sql, "lake statement --database --output"),
    "score": (_score, "folder --model --since --output"),
    "history": (_history, "lake --output"),
}
# Not recorded in the job history: commands that modify no table, and `run`, which records each stage itself.
_UNTRACKED_COMMANDS = ("query", "sql", "score", "history", "run")


def _format_query_list() -> str:
    lines = []
    for area, queries in AREAS.items():
        lines += [
            f"\n{area}:",
            *[f"  {query.__name__}: {query.__doc__}" for query in queries],
        ]
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardlake", description="A lakehouse for card transactions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_query_list() if handler is _query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=name)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_OPTIONS.get(arg_name, {}))
    return parser


def _history_folder(spark: SparkSession, options: dict) -> str:
    """Return the target lake's job history folder, falling back to `<target>.history`."""
    if "lake" in options:
        return Lake(spark, options["lake"]).job_history_folder
    target = (options.get("silver_base") or options["target"]).rstrip("/")
    lake_match = re.fullmatch(r"(.+)/silver(?:/[^/]+)?", target)
    return (
        Lake(spark, lake_match[1]).job_history_folder
        if lake_match
        else f"{target}.history"
    )


def _execute(spark: SparkSession, command: str, **options) -> None:
    handler, run = _COMMANDS[command][0], Run()
    log.info("cardlake %s on Spark %s: %s", __version__, spark.version, command)
    if handler in (_raw_to_silver, _labels_to_silver):
        options["run"] = run
    with (
        nullcontext()
        if command in _UNTRACKED_COMMANDS
        else recorded(spark, _history_folder(spark, options), run, command)
    ):
        handler(spark, **options)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardlake").setLevel(logging.INFO)
    try:
        _execute(spark or build_session(), **options)
    except (CardlakeError, AnalysisException) as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0
