"""The command line. A command that finds something wrong exits with 1, for a scheduler to see."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from halfhourly.feeds import FEEDS
from halfhourly.jobs import landing
from halfhourly.jobs.ingestion import Ingestion, recover
from halfhourly.jobs.lake import Lake
from halfhourly.jobs.quality import CheckReport
from halfhourly.operators.checks import PASS, WARN
from halfhourly.plans.audits.timeliness import summarise_runs
from halfhourly.plans.expectations import Severities
from halfhourly.plans.requests import JOBS
from halfhourly.queries import (
    audits,
    ingestion,
    marts,
    models,
    quality,
    raw,
    revisions,
    staging,
    streams,
)
from halfhourly.session import create_session
from halfhourly.sources import dump, run_log
from halfhourly.sources.live import LiveTransport, public_catalog
from halfhourly.sources.raw import scan_snapshots
from halfhourly.sources.recorded import RecordedTransport
from halfhourly.sources.snapshot_log import Receipts
from halfhourly.sources.tables import read_table, stream_table
from halfhourly.storage.segments import TARGET_BYTES
from halfhourly.streaming.control import await_all
from halfhourly.streaming.landing import start_landing
from halfhourly.streaming.marts import start_marts

_QUERY_MODULES = (
    ingestion,
    raw,
    staging,
    quality,
    revisions,
    marts,
    audits,
    streams,
    models,
)
_FEEDS = {feed.endpoint: feed for feed in FEEDS}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    if options.run is _list:
        return _list()
    settings = dict(setting.split("=", 1) for setting in options.conf)
    return options.run(spark or create_session(options.master, settings), options)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ready-made query, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _list() -> int:
    """List the ready-made queries."""
    for name, query in get_named_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a ready-made query over a data folder, and show or store its result."""
    result = get_named_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
    return 0


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one ingestion job and land its responses in the lake."""
    given = {
        name: getattr(options, name) for name in ("endpoint", "start", "end", "years")
    }
    try:
        record = (
            _ingestion(spark, options)
            .launch(options.job, options.as_of, **given)
            .first()
        )
    except ValueError as refusal:
        print(refusal)
        return 1
    print(
        f"run {record.run_id}: landed {record.n_landed} of {record.n_planned} responses"
    )
    if record.failure:
        print(f"stopped at {record.failed_url}: {record.failure}")
    return int(record.status != "ok")


def _rerun(spark: SparkSession, options: argparse.Namespace) -> int:
    """Repeat the ingestion runs that the lake's audit table has as failed or unfinished."""
    restarted = _ingestion(spark, options)
    repeat = restarted.resume if options.resume else restarted.rerun_failed
    silence = timedelta(minutes=options.quiet_minutes)
    outcomes = repeat(quiet_since=datetime.now(UTC) - silence if silence else None)
    counts = dict(outcomes.groupBy("outcome").count().collect())
    print(
        f"landed {counts.get('landed', 0)} responses; {counts.get('failed', 0)} runs still fail"
    )
    return int("failed" in counts)


def _recover(spark: SparkSession, options: argparse.Namespace) -> int:
    """Land what stopped jobs had received or begun to append, without fetching anything."""
    recover(Lake(spark, options.lake))
    return 0


def _import(spark: SparkSession, options: argparse.Namespace) -> int:
    """Append the three raw tables of a data folder to the lake's snapshot log."""
    snapshots = scan_snapshots(spark, options.data)
    Lake(spark, options.lake).log.append(snapshots, landing.IMPORTED, options.name)
    return 0


def _land(spark: SparkSession, options: argparse.Namespace) -> int:
    """Append a data folder's new envelopes to the lake's snapshot log, each exactly once."""
    envelopes = stream_table(spark, options.data, "fetch_envelopes")
    await_all(start_landing(envelopes, Lake(spark, options.lake).log, options.interval))
    return 0


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild the lake's staging models and calendar, and run all data checks."""
    lake = Lake(spark, options.lake)
    report = lake.warehouse.build(
        lake.log.read(), _parse_severity_overrides(options), options.warn_limit
    )
    _print_failures(report)
    lake.warehouse.summary().orderBy("model").show(truncate=False)
    return int(report.has_errors())


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the data checks on the staged rows of a feed's span of receipts, and read no others."""
    warehouse = Lake(spark, options.lake).warehouse
    receipts = _parse_receipt_range(options)
    severities = _parse_severity_overrides(options)
    report = warehouse.check(receipts, severities, options.warn_limit)
    _print_failures(report)
    if options.offenders:
        for name, rows in warehouse.offenders(receipts, severities).items():
            rows.write.parquet(f"{options.offenders}/{name}")
    return int(report.has_errors())


def _replay(spark: SparkSession, options: argparse.Namespace) -> int:
    """Stage a feed's span of receipts anew from the lake's log, and leave the rest as it is."""
    lake = Lake(spark, options.lake)
    lake.warehouse.replay(lake.log, _parse_receipt_range(options))
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Bring the lake's marts up to date with the snapshots that landed since the last refresh."""
    lake = Lake(spark, options.lake)
    snapshots = lake.log.stream(with_merged=True, since=options.since)
    await_all(start_marts(snapshots, lake.marts.path, interval=options.interval))
    return 0


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge the small files of the lake's snapshot log and run audit, which may be in use."""
    n_files = Lake(spark, options.lake).compact(
        options.target_mb << 20, _parse_receipt_range(options)
    )
    print(f"merged {n_files} files")
    return 0


def _superseded(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the lake's files and folders that nothing reads any more, for a retention job."""
    for path in Lake(spark, options.lake).superseded():
        print(path)
    return 0


def _dump(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write the raw tables of a data folder as text files."""
    dump.dump_raw(spark, options.data, options.dump, options.compression)
    return 0


def _restore(spark: SparkSession, options: argparse.Namespace) -> int:
    """Create the raw tables of a new data folder from a dump."""
    dump.restore_raw(spark, options.dump, options.data)
    if options.verify_against:
        dump.verify_restore(spark, options.verify_against, options.data)
    return 0


def _run_log(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a collector's text log into the lake, and summarise its runs."""
    runs = run_log.load_run_log(run_log.read_lines(spark, options.logs), options.lake)
    summarise_runs(runs).orderBy("source_name").show(truncate=False)
    return 0


def _ingestion(spark: SparkSession, options: argparse.Namespace) -> Ingestion:
    lake = Lake(spark, options.lake)
    if not options.replay:
        catalog = public_catalog(spark)
        transport = LiveTransport(options.max_concurrent)
    else:
        catalog = read_table(spark, options.replay, "feed_catalog")
        transport = RecordedTransport(
            read_table(spark, options.replay, "source_replies")
        )
    return Ingestion(lake, catalog, transport, options.slices)


def _parse_receipt_range(options: argparse.Namespace) -> Receipts:
    return Receipts(_FEEDS.get(options.feed), options.start, options.end)


def _parse_severity_overrides(options: argparse.Namespace) -> Severities:
    return {tuple(check.split(".")): WARN for check in options.warn_only}


def _print_failures(report: CheckReport) -> None:
    noteworthy = report.rows.where(f"status != '{PASS}'").orderBy(
        "status", "model", "check_name"
    )
    for row in noteworthy.collect():
        print(
            f"{row.status:5} {row.model}.{row.check_name}.{row.column_name}: {row.failures}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("halfhourly", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(run=run)
        for folder in folders:
            own.add_argument(f"--{folder}", required=True, metavar="PATH")
        return own

    command(_list)
    query = command(_query, "data")
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument(
        "--output", metavar="PATH", help="a new folder for the result as Parquet"
    )

    ingest = command(_ingest, "lake")
    rerun = command(_rerun, "lake")
    ingest.add_argument("job", choices=dict.fromkeys(job.name for job in JOBS))
    ingest.add_argument("--as-of", type=datetime.fromisoformat, help="by default now")
    ingest.add_argument(
        "--from", dest="start", help="a date, or an instant with its zone"
    )
    ingest.add_argument("--to", dest="end", help="a date, or an instant with its zone")
    ingest.add_argument("--endpoint", help="the feed of an elexon_range")
    ingest.add_argument(
        "--years", type=int, nargs="*", default=(), help="of a neso_backfill"
    )
    for fetching in (ingest, rerun):
        fetching.add_argument(
            "--replay", metavar="PATH", help="answer from recorded replies"
        )
        fetching.add_argument(
            "--max-concurrent", type=int, default=LiveTransport.max_concurrent
        )
        fetching.add_argument("--slices", type=int, help="store a run in so many steps")
    rerun.add_argument(
        "--resume", action="store_true", help="skip the requests that have landed"
    )
    rerun.add_argument(
        "--quiet-minutes", type=int, default=0, help="spare runs heard from since"
    )
    command(_recover, "lake")

    command(_import, "data", "lake").add_argument(
        "--name", help="makes it safe to repeat"
    )
    build = command(_build, "lake")
    check = command(_check, "lake")
    check.add_argument(
        "--offenders", metavar="PATH", help="a new folder for the rows at fault"
    )
    for checking in (build, check):
        checking.add_argument(
            "--warn-only", nargs="*", default=(), metavar="MODEL.CHECK.COLUMN"
        )
        checking.add_argument(
            "--warn-limit", type=int, help="above this, a warning is an error"
        )
    refresh = command(_refresh, "lake")
    refresh.add_argument(
        "--since", type=date.fromisoformat, help="list no earlier date of receipt"
    )
    for streaming in (command(_land, "data", "lake"), refresh):
        streaming.add_argument("--interval", help="keep running, such as '1 minute'")
    replay = command(_replay, "lake")
    compact = command(_compact, "lake")
    compact.add_argument("--target-mb", type=int, default=TARGET_BYTES >> 20)
    for partial in (check, replay, compact):
        partial.add_argument("--feed", choices=_FEEDS, help="by default all")
        partial.add_argument(
            "--from", dest="start", type=datetime.fromisoformat, help="a receipt"
        )
        partial.add_argument(
            "--to", dest="end", type=datetime.fromisoformat, help="excluded"
        )
    command(_superseded, "lake")
    command(_run_log, "logs", "lake")
    command(_dump, "data", "dump").add_argument(
        "--compression", default=dump.COMPRESSION
    )
    command(_restore, "dump", "data").add_argument("--verify-against", metavar="PATH")
    return parser
