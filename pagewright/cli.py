"""Convert wiki dumps, load them into a database and analyse those loads, on Apache Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pagewright import storage
from pagewright.operators.pages import ConversionOptions
from pagewright.plans import (
    benchmark,
    convert,
    database_sync,
    export,
    gather,
    load,
    logs,
    sync,
)
from pagewright.queries.catalog import named_queries
from pagewright.schemas import DEFAULT_WORKERS
from pagewright.session import build_session, default_settings
from pagewright.sinks.database import (
    DEFAULT_BATCH_ROWS,
    DEFAULT_TABLE,
    DEFAULT_TRANSACTION_ROWS,
    Database,
    LoadSettings,
    PageTable,
)
from pagewright.sinks.run_records import Configuration, RunRecords
from pagewright.sources.archives import read_archives
from pagewright.sources.blocks import read_block_files
from pagewright.sources.growing_logs import tail_logs
from pagewright.sources.split_dumps import read_dump_files
from pagewright.sources.stage import read_stage, stream_stage
from pagewright.sources.tables import FILES_PER_BATCH
from pagewright.streaming.load import StageLoader
from pagewright.streaming.logs import LogTailer

Arguments = argparse.Namespace

_CLI_OPTIONS = {
    "--input": {
        "nargs": "+",
        "required": True,
        "help": "files, folders or glob patterns to read",
    },
    "--stage": {
        "required": True,
        "help": "a conversion's output, or a folder of Parquet files",
    },
    "--out-dir": {
        "required": True,
        "help": "the folder for the job's tables and quarantine",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "--salvage": {
        "action": "store_true",
        "help": "take what pages damaged files still hold",
    },
    "--redirect-tags": {
        "action": "store_true",
        "help": "let a <redirect> element flag a page",
    },
    "--latest-revision": {
        "action": "store_true",
        "help": "keep the newest of several revisions",
    },
    "--allow-incomplete": {
        "action": "store_true",
        "help": "go on although dump files are cut",
    },
    "--db-url": {
        "required": True,
        "help": "a JDBC URL or postgres://user:password@host/database",
    },
    "--table": {
        "default": DEFAULT_TABLE,
        "help": "the target table (default: %(default)s)",
    },
    "--workers": {
        "type": int,
        "default": DEFAULT_WORKERS,
        "help": "connections to load over",
    },
    "--worker-counts": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "the counts to try",
    },
    "--batch-rows": {
        "type": int,
        "default": DEFAULT_BATCH_ROWS,
        "help": "rows per insert batch",
    },
    "--commit-rows": {
        "type": int,
        "default": DEFAULT_TRANSACTION_ROWS,
        "help": "rows per commit",
    },
    "--log": {"help": "the metrics log to write, replacing an old one"},
    "--records": {
        "help": "the folder of tables that runs are added to (default: --out-dir)"
    },
    "--config": {
        "type": json.loads,
        "help": "the database's config_id, name and settings as JSON",
    },
    "--configs": {
        "type": Path,
        "required": True,
        "help": "a JSON list of these, each with db_url",
    },
    "--max-files": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "stage files per batch",
    },
    "--every": {
        "help": "keep following the input at this interval, such as '10 seconds'"
    },
    "--logs": {"required": True, "help": "a growing metrics log, or a folder of them"},
    "--target": {"required": True, "help": "the folder of the written target table"},
    "--tables": {"required": True, "help": "the folder of Parquet tables"},
    "kind": {"choices": list(gather.FILE_READERS), "help": "the table to write"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
}
_SHORT_FLAGS = {"--workers": ["-w"]}

_CONVERSION_FLAGS = ("--input", "--out-dir", "--redirect-tags", "--latest-revision")
_BATCH_SIZE_FLAGS = ("--batch-rows", "--commit-rows")
_CONNECTION_FLAGS = ("--db-url", "--table", "--workers", *_BATCH_SIZE_FLAGS)
_RUN_RECORD_FLAGS = ("--records", "--config")
_LOAD_FLAGS = (*_CONNECTION_FLAGS, *_RUN_RECORD_FLAGS, "--log")


def _build_rules(args: Arguments) -> ConversionOptions:
    return ConversionOptions(args.redirect_tags, args.latest_revision)


def _table(spark: SparkSession, args: Arguments) -> PageTable:
    return PageTable(Database.at(spark, args.db_url), args.table)


def _build_load_settings(args: Arguments) -> LoadSettings:
    return LoadSettings(vars(args).get("workers", 1), args.batch_rows, args.commit_rows)


def _write_and_show(df: DataFrame, args: Arguments, name: str) -> None:
    storage.write_table(df, f"{args.out_dir}/{name}").show(truncate=40)


def _build_run_records(spark: SparkSession, args: Arguments) -> RunRecords:
    configuration = args.config and Configuration(**args.config)
    return RunRecords(spark, args.records or args.out_dir, configuration)


def _build_load_options(spark: SparkSession, args: Arguments) -> dict:
    options = {
        "table": _table(spark, args),
        "folder": args.out_dir,
        "settings": _build_load_settings(args),
    }
    return options | {"log_file": args.log, "records": _build_run_records(spark, args)}


def _convert(spark: SparkSession, args: Arguments) -> None:
    """Convert XML dumps of any size into a staging table."""
    options = _build_rules(args)
    convert.convert_dump_files(
        spark, args.input, args.out_dir, options, args.strict, args.salvage
    )


def _convert_archives(spark: SparkSession, args: Arguments) -> None:
    """Convert folders of small bzip2 dumps, rejecting corrupt files entirely."""
    convert.convert_archive_folders(
        spark, args.input, args.out_dir, _build_rules(args), args.strict
    )


def _import_blocks(spark: SparkSession, args: Arguments) -> None:
    """Import folders of block files into a staging table."""
    convert.import_block_folders(spark, args.input, args.out_dir, args.strict)


def _create_table(spark: SparkSession, args: Arguments) -> None:
    """Create the empty target table in a database."""
    _table(spark, args).create()


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load staged pages into a database table, or resume an interrupted load."""
    load.load_pages(read_stage(spark, args.stage), **_build_load_options(spark, args))


def _load_blocks(spark: SparkSession, args: Arguments) -> None:
    """Load folders of block files into a database table and print each file's page count."""
    files_df = read_block_files(spark, args.input)
    import_result, _ = load.load_blocks(files_df, **_build_load_options(spark, args))
    for file in import_result.files.orderBy("folder", "file_name").toLocalIterator():
        print(
            f"{file.folder}/{file.file_name}: {file.status}, {file.n_pages or 0} pages"
        )


def _load_dumps(spark: SparkSession, args: Arguments) -> None:
    """Convert and load XML dumps, resuming after any interruption."""
    load.load_dump_files(
        args.input, rules=_build_rules(args), **_build_load_options(spark, args)
    )


def _load_stream(spark: SparkSession, args: Arguments) -> None:
    """Load staged files in micro-batches, resuming from a checkpoint."""
    backlog_df = read_stage(spark, args.stage)
    loader = StageLoader(
        spark,
        args.out_dir,
        _table(spark, args),
        _build_load_settings(args),
        backlog=backlog_df,
    )
    loader.start(
        stream_stage(spark, args.stage, args.max_files), args.every
    ).awaitTermination()


def _sweep_workers(spark: SparkSession, args: Arguments) -> None:
    """Load staged pages with several worker counts and compare throughput."""
    staged_df = read_stage(spark, args.stage)
    database = Database.at(spark, args.db_url)
    run_records = _build_run_records(spark, args)
    settings = _build_load_settings(args)
    rates_df = benchmark.sweep_workers(
        staged_df, database, args.worker_counts, run_records, settings
    )
    _write_and_show(rates_df, args, "rates")


def _compare_configs(spark: SparkSession, args: Arguments) -> None:
    """Load staged pages into each database configuration's empty table and compare the runs."""
    tables = {}
    for entry in json.loads(args.configs.read_text()):
        database = Database.at(spark, entry.pop("db_url"))
        table_name = entry.pop("table", DEFAULT_TABLE)
        tables[Configuration(**entry)] = PageTable(database, table_name)
    staged_df = read_stage(spark, args.stage)
    settings = _build_load_settings(args)
    _write_and_show(
        benchmark.compare_configurations(staged_df, tables, args.out_dir, settings),
        args,
        "compared",
    )


def _upsert_db(spark: SparkSession, args: Arguments) -> None:
    """Upsert staged pages into a database table, replacing older revisions with newer ones."""
    staged_df = read_stage(spark, args.stage)
    database_sync.upsert(
        staged_df, _table(spark, args), args.out_dir, _build_load_settings(args)
    )


def _repair_db(spark: SparkSession, args: Arguments) -> None:
    """Sync a database table to match a staging table, deleting pages that are not staged."""
    staged_df = read_stage(spark, args.stage)
    if staged_df.isEmpty():
        raise SystemExit(
            f"{args.stage} holds no staged rows; a repair would empty the table"
        )
    database_sync.repair(
        staged_df, _table(spark, args), args.out_dir, _build_load_settings(args)
    )


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Insert the staged pages that are missing from a file-based table."""
    sync.resume_load(
        read_stage(spark, args.stage), sync.page_table(spark, args.target), args.out_dir
    )


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert staged pages into a file-based table, replacing older revisions with newer ones."""
    sync.upsert(
        read_stage(spark, args.stage), sync.page_table(spark, args.target), args.out_dir
    )


def _apply_changes(spark: SparkSession, args: Arguments) -> None:
    """Merge incremental bzip2 dumps into a file-based table."""
    target = sync.page_table(spark, args.target)
    sync.apply_archives(read_archives(spark, args.input), target, args.out_dir)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh a file-based table to match a full dump."""
    fragments = read_dump_files(spark, args.input)
    target = sync.page_table(spark, args.target)
    changes_df = sync.refresh_from_dump(
        fragments, target, args.out_dir, _build_rules(args), args.allow_incomplete
    )
    changes_df.groupBy("change").count().show()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export staged pages as key-value pairs."""
    export.export_pairs(read_stage(spark, args.stage), args.out_dir)


def _build_progress_curves(spark: SparkSession, args: Arguments) -> None:
    """Build each run's progress curve (pages over time) from metrics logs."""
    _write_and_show(
        logs.build_progress_from_files(spark, args.input, args.out_dir, args.strict),
        args,
        "progress",
    )


def _follow_logs(spark: SparkSession, args: Arguments) -> None:
    """Tail metrics logs into a table of log lines and periodically show the status."""
    tailer = LogTailer(spark, args.out_dir)
    query = tailer.start(tail_logs(spark, args.logs), args.every)
    while not query.awaitTermination(10):
        tailer.status().show(truncate=40)
    tailer.status().show(truncate=40)


def _ingest_raw_files(spark: SparkSession, args: Arguments) -> None:
    """Ingest raw files into one of the source tables for the named queries."""
    gather.ingest_files(spark, args.input, args.tables, args.kind)


def _run_named_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of tables, saving its result and any other output."""
    with default_settings(spark, {storage.OUTPUT_FOLDER_SETTING: args.out_dir}):
        _write_and_show(named_queries()[args.name](spark, args.tables), args, args.name)


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]
] = {
    "convert": (_convert, [*_CONVERSION_FLAGS, "--strict"]),
    "convert-archives": (_convert_archives, [*_CONVERSION_FLAGS, "--strict"]),
    "import-blocks": (_import_blocks, ["--input", "--out-dir", "--strict"]),
    "create-table": (_create_table, ["--db-url", "--table"]),
    "load": (_load, ["--stage", "--out-dir", *_LOAD_FLAGS]),
    "load-blocks": (_load_blocks, ["--input", "--out-dir", *_LOAD_FLAGS]),
    "load-dumps": (_load_dumps, [*_CONVERSION_FLAGS, *_LOAD_FLAGS]),
    "load-stream": (
        _load_stream,
        ["--stage", "--out-dir", *_CONNECTION_FLAGS, "--max-files", "--every"],
    ),
    "sweep": (
        _sweep_workers,
        [
            "--stage",
            "--out-dir",
            "--db-url",
            "--worker-counts",
            *_BATCH_SIZE_FLAGS,
            *_RUN_RECORD_FLAGS,
        ],
    ),
    "compare": (
        _compare_configs,
        ["--stage", "--out-dir", "--configs", "--workers", *_BATCH_SIZE_FLAGS],
    ),
    "upsert-db": (_upsert_db, ["--stage", "--out-dir", *_CONNECTION_FLAGS]),
    "repair-db": (_repair_db, ["--stage", "--out-dir", *_CONNECTION_FLAGS]),
    "resume": (_resume, ["--stage", "--target", "--out-dir"]),
    "upsert": (_upsert, ["--stage", "--target", "--out-dir"]),
    "apply-changes": (_apply_changes, ["--input", "--target", "--out-dir"]),
    "refresh": (_refresh, [*_CONVERSION_FLAGS, "--target", "--allow-incomplete"]),
    "export": (_export, ["--stage", "--out-dir"]),
    "progress": (_build_progress_curves, ["--input", "--out-dir", "--strict"]),
    "follow": (_follow_logs, ["--logs", "--out-dir", "--every"]),
    "gather": (_ingest_raw_files, ["kind", "--input", "--tables"]),
    "query": (_run_named_query, ["name", "--tables", "--out-dir"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(
                *_SHORT_FLAGS.get(option, []), option, **_CLI_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pagewright").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
