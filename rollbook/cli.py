"""Run Rollbook's jobs from the command line."""

from __future__ import annotations

import json
import logging
import os
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import exports, loading, maintenance, queues, reporting, write_back
from rollbook.model import TABLES, Database
from rollbook.models import predictions, recommendations, segments
from rollbook.operators import generate, reports
from rollbook.queries import SavedQuery, saved_queries
from rollbook.session import build_session
from rollbook.sources.catalog import run_sql
from rollbook.sources.csv_files import read_csv_records
from rollbook.sources.jdbc import Connection, open_jdbc_database, write_jdbc
from rollbook.sources.parquet import read_extract, read_parquet, read_stream
from rollbook.sources.store import Snapshot, Store
from rollbook.streaming import counts, grades, ingest, registrations
from rollbook.streaming.live import LiveTable

Command = Callable[[SparkSession, Namespace], int | None]

_STREAM_INPUTS = {
    "overview": "enrollment",
    "hourly": "admin_request",
    "ingest": "csv_record",
    "registrations": "registration_request",
    "grades": "grade_request",
}
_LIVE_TABLES = {
    table.name: table
    for module in (counts, grades, ingest, registrations)
    for table in vars(module).values()
    if isinstance(table, LiveTable)
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        return args.run(build_session(args.master, dict(args.conf)), args) or 0
    except ArgumentTypeError as error:
        parser.error(str(error))


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store from four existing Parquet tables without copying them."""
    _describe(Store(spark, args.store).adopt(args.data))


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write a synthetic database as four CSV tables."""
    sizes = generate.Sizes(args.teachers, args.students, args.courses)
    _show(exports.generate_dataset(Store(spark, args.output), sizes, args.seed), args)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Build a new database from CSV, accepting or rejecting each file as a whole."""
    _show(
        loading.bulk_load_database(
            _records(spark, args), Store(spark, args.store), args.catalog
        ),
        args,
    )


def _load_records(spark: SparkSession, args: Namespace) -> None:
    """Build a new database from valid CSV records and quarantine invalid ones."""
    outcomes = loading.bulk_load_with_quarantine(
        _records(spark, args), Store(spark, args.store)
    )
    _show(outcomes.groupBy("table_name", "outcome").count(), args)


def _import(spark: SparkSession, args: Namespace) -> None:
    """Import CSV records from other campuses, assigning new ids."""
    id_map = loading.import_campuses(_records(spark, args), Store(spark, args.store))
    _show(id_map.groupBy("table_name", "outcome").count(), args)


def _refresh_catalog(spark: SparkSession, args: Namespace) -> None:
    """Point a catalog database at the latest version of the store."""
    _show(
        reports.table_counts(
            loading.refresh_catalog(Store(spark, args.store), args.catalog)
        ),
        args,
    )


def _copy_postgresql(spark: SparkSession, args: Namespace) -> None:
    """Copy the four tables from PostgreSQL."""
    source = open_jdbc_database(spark, _connection(args), args.connections)
    _show(
        reports.table_counts(
            loading.create_tables(Store(spark, args.store), args.catalog, source)
        ),
        args,
    )


def _append_postgresql(spark: SparkSession, args: Namespace) -> None:
    """Append Parquet rows to a PostgreSQL table, using database-generated ids."""
    row_count = write_jdbc(
        read_parquet(spark, args.table, args.input),
        _connection(args),
        args.table,
        args.connections,
    )
    print(f"Appended {row_count} rows to {args.table}")


def _write_back(spark: SparkSession, args: Namespace) -> None:
    """Apply the grade and registration queues to PostgreSQL and record the outcomes in a store."""
    snapshot = write_back.write_back_requests(
        _connection(args),
        Store(spark, args.output),
        grades=read_parquet(spark, "grade_request", args.grades),
        registrations=read_parquet(spark, "registration_request", args.registrations),
        today=args.today,
        connections=args.connections,
    )
    _show(snapshot.table(write_back.RECEIPTS), args)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the database as CSV."""
    _describe(
        exports.export_csv(_load_database(spark, args), Store(spark, args.output))
    )


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Export a referentially consistent sample with a fraction of the students."""
    _describe(
        exports.export_sample(
            _load_database(spark, args),
            Store(spark, args.output),
            args.fraction,
            args.seed,
        )
    )


def _audit(spark: SparkSession, args: Namespace) -> int:
    """Validate an extract against all rules. Exit with status 1 if validation fails."""
    audit = maintenance.audit_extract(
        read_extract(spark, args.extract), Store(spark, args.output)
    )
    _show(audit.summary.where("violations > 0"), args)
    return 0 if audit.clean else 1


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one table of an extract into the database."""
    staged = read_extract(spark, args.extract)[args.table]
    merged = maintenance.merge_staged(Store(spark, args.store), args.table, staged)
    _show(merged.groupBy("outcome").count(), args)


def _merge_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Merge duplicate student accounts and deduplicate enrollments."""
    outcomes = maintenance.merge_duplicate_students(Store(spark, args.store))
    _show(outcomes.groupBy("table_name", "outcome").count(), args)


def _register(spark: SparkSession, args: Namespace) -> None:
    """Create and enroll students from the registration queue."""
    requests = read_parquet(spark, "registration_request", args.queue)
    _describe(
        queues.register_and_enroll(Store(spark, args.store), requests, args.today)
    )


def _grade(spark: SparkSession, args: Namespace) -> None:
    """Apply the queue of grade and status changes."""
    _describe(
        queues.update_grades(
            Store(spark, args.store), read_parquet(spark, "grade_request", args.queue)
        )
    )


def _admin(spark: SparkSession, args: Namespace) -> None:
    """Apply the queue of enrollments and deletes."""
    requests = read_parquet(spark, "admin_request", args.queue)
    _describe(
        queues.replay_admin_requests(Store(spark, args.store), requests, args.today)
    )


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Apply all three queues and publish the changes in a single commit."""
    snapshot = queues.apply_request_batch(
        Store(spark, args.store),
        grades=read_parquet(spark, "grade_request", args.grades),
        registrations=read_parquet(spark, "registration_request", args.registrations),
        administration=read_parquet(spark, "admin_request", args.admin),
        today=args.today,
    )
    _describe(snapshot)


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the ten standard reports."""
    params = reporting.ReportParameters(
        args.course_id, args.title, args.email, args.teacher_id, args.today, args.top
    )
    _show(
        reporting.publish_reports(
            _load_database(spark, args), Store(spark, args.output), params
        ),
        args,
    )


def _learn(spark: SparkSession, args: Namespace) -> None:
    """Train a model and save it with its predictions and evaluation metrics."""
    db = _load_database(spark, args)
    output = Store(spark, args.output)
    cutoff = args.cutoff or args.today
    trainers = {
        "dropout": lambda: predictions.predict_dropout(db, cutoff, output),
        "grade": lambda: predictions.predict_final_grade(db, cutoff, output),
        "course-size": lambda: predictions.forecast_course_enrollments(
            db, cutoff, args.today, output
        ),
        "suggestions": lambda: recommendations.recommend_courses(
            db, output, hold_out=not args.use_all
        ),
        "segments": lambda: segments.segment_students(db, output),
    }
    _show(trainers[args.model](), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a live table in the store by streaming Parquet files from an input directory."""
    stream_df = read_stream(spark, _STREAM_INPUTS[args.name], args.input)
    store = Store(spark, args.store)
    streams = {
        "overview": lambda: counts.stream_course_overview(
            stream_df, _load_database(spark, args), store, args.every
        ),
        "hourly": lambda: counts.stream_enroll_requests_hourly(
            stream_df, _load_database(spark, args), store, args.every
        ),
        "ingest": lambda: ingest.stream_csv_ingest(stream_df, store, args.every),
        "registrations": lambda: registrations.stream_registrations(
            stream_df, _load_database(spark, args), store, every=args.every
        ),
        "grades": lambda: grades.stream_update_grades(stream_df, store, args.every),
    }
    streams[args.name]().awaitTermination()


def _write_through(spark: SparkSession, args: Namespace) -> None:
    """Merge the grade stream's changes into the enrollment table."""
    _describe(grades.write_through(Store(spark, args.store)))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SELECT over the four tables."""
    params = {name: _sql_value(text) for name, text in args.param}
    _show(run_sql(_load_database(spark, args), args.statement, params), args)


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """List a store's tables and their locations, or show one table."""
    snapshot = Store(spark, args.store).latest()
    if args.table is None:
        _describe(snapshot)
    else:
        live_table = _LIVE_TABLES.get(args.table)
        _show(
            (
                snapshot.table(args.table)
                if live_table is None
                else live_table.read(snapshot)
            ),
            args,
        )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a saved query on a data directory. Page, report and analytics queries also accept a store."""
    query = saved_queries()[args.name]
    result = query(spark, args.data, **_query_arguments(query, args.param))
    if args.output is not None:
        result = reporting.publish_table(Store(spark, args.output), args.name, result)
    _show(result, args)


def _load_database(spark: SparkSession, args: Namespace) -> Database:
    return Store(spark, args.store).latest().database()


def _connection(args: Namespace) -> Connection:
    if args.url is not None:
        return Connection(args.url)
    if None in (args.database, args.user):
        raise ArgumentTypeError("--host needs --database and --user")
    password = os.environ.get("PGPASSWORD", "")
    return Connection.postgresql(
        args.host, args.port, args.database, args.user, password, args.ssl_mode
    )


def _records(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.records is not None:
        return read_parquet(spark, "csv_record", args.records)
    if args.export is not None:
        exported_tables = Store(spark, args.export).latest().tables
        return read_csv_records(
            spark, {table: exported_tables[table].folders[0] for table in TABLES}
        )
    return read_csv_records(spark, dict(args.csv))


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=60)


def _describe(snapshot: Snapshot) -> None:
    print(f"Version {snapshot.version} of {snapshot.store.root}")
    for name, entry in snapshot.tables.items():
        print(f"  {name}: {', '.join(entry.folders)}")
    for name, value in snapshot.properties.items():
        print(f"  {name} = {json.dumps(value)}")


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _query_arguments(
    query: SavedQuery, params: Sequence[tuple[str, str]]
) -> dict[str, Any]:
    """Parse parameter values using the query's type hints. Repeat a parameter name to pass a list.

    If the query takes `today`, it defaults to the current date.
    """
    type_hints = get_type_hints(query)
    kwargs = {"today": date.today()} if "today" in type_hints else {}
    for name, text in params:
        if name not in (query.__kwdefaults__ or ()):
            raise ArgumentTypeError(
                f"{query.__name__} takes {', '.join(query.__kwdefaults__ or ['no parameters'])}"
            )
        allowed_types = get_args(type_hints[name]) or (type_hints[name],)
        value = (
            int(text)
            if int in allowed_types
            else date.fromisoformat(text) if date in allowed_types else text
        )
        kwargs[name] = (
            [*kwargs.get(name, ()), value]
            if get_origin(type_hints[name]) is Sequence
            else value
        )
    return kwargs


def _sql_value(text: str) -> Any:
    """Parse a SQL parameter as JSON, then as an ISO date, falling back to the raw string."""
    for parse in (json.loads, date.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            continue
    return text


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rollbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not set one"
    )
    parser.add_argument(
        "--conf", type=_assignment, action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_options = {
        "--store": {"required": True, "help": "the store that holds the database"},
        "--output": {
            "required": True,
            "help": "the store in which to publish the result",
        },
        "--data": {
            "required": True,
            "help": "a folder of <table>.parquet files or folders",
        },
        "--extract": {
            "required": True,
            "help": "a folder of staged_<table>.parquet files or folders",
        },
        "--queue": {
            "required": True,
            "help": "the Parquet file or folder of the requests",
        },
        "--grades": {
            "required": True,
            "help": "the Parquet file or folder of the grade queue",
        },
        "--registrations": {
            "required": True,
            "help": "the Parquet file or folder of the registration queue",
        },
        "--admin": {
            "required": True,
            "help": "the Parquet file or folder of the administrators' queue",
        },
        "--catalog": {"default": "school", "help": "the catalog database to recreate"},
        "--today": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "YYYY-MM-DD",
        },
        "--seed": {"type": int, "default": generate.DEFAULT_SEED},
        "--param": {
            "type": _assignment,
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
        },
    }

    def add_command(name: str, handler: Command, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **shared_options[option])
        return subparser

    _add_transfer_commands(add_command)
    _add_postgresql_commands(add_command)
    _add_change_commands(add_command)
    _add_reading_commands(add_command)
    return parser


def _add_transfer_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command("adopt", _adopt, "--data", "--store")
    generate_parser = add_command("generate", _generate, "--output", "--seed")
    for table, count in vars(generate.Sizes()).items():
        generate_parser.add_argument(f"--{table}", type=int, default=count)

    load_parser = add_command("load", _load, "--store")
    load_parser.add_argument(
        "--catalog", help="a catalog database to recreate over the loaded tables"
    )
    for subparser in (
        load_parser,
        add_command("load-records", _load_records, "--store"),
        add_command("import", _import, "--store"),
    ):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--csv", type=_assignment, action="append", metavar="TABLE=PATH"
        )
        source_group.add_argument(
            "--export", help="a store written by export or generate"
        )
        source_group.add_argument(
            "--records", help="a Parquet table of raw CSV records"
        )

    add_command("refresh-catalog", _refresh_catalog, "--store", "--catalog")
    add_command("export", _export, "--store", "--output")
    add_command("sample", _sample, "--store", "--output", "--seed").add_argument(
        "--fraction", type=float, default=0.1
    )


def _add_postgresql_commands(add_command: Callable[..., ArgumentParser]) -> None:
    copy_parser = add_command(
        "copy-postgresql", _copy_postgresql, "--store", "--catalog"
    )
    append_parser = add_command("append-postgresql", _append_postgresql)
    append_parser.add_argument("table", choices=TABLES)
    append_parser.add_argument(
        "--input", required=True, help="a Parquet file or folder of new rows"
    )
    write_back_parser = add_command(
        "write-back", _write_back, "--output", "--grades", "--registrations", "--today"
    )
    for subparser in (copy_parser, append_parser, write_back_parser):
        connection_group = subparser.add_mutually_exclusive_group(required=True)
        connection_group.add_argument(
            "--host", help="the password is read from PGPASSWORD"
        )
        connection_group.add_argument(
            "--url",
            help="a complete JDBC URL, in place of the other connection settings",
        )
        for option in ("--database", "--user", "--ssl-mode"):
            subparser.add_argument(option)
        subparser.add_argument("--port", type=int, default=5432)
        subparser.add_argument("--connections", type=int, default=8)


def _add_change_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command("audit", _audit, "--extract", "--output")
    add_command("merge", _merge, "--store", "--extract").add_argument(
        "table", choices=TABLES
    )
    add_command("merge-duplicates", _merge_duplicates, "--store")
    add_command("register", _register, "--store", "--queue", "--today")
    add_command("grade", _grade, "--store", "--queue")
    add_command("admin", _admin, "--store", "--queue", "--today")
    add_command(
        "nightly",
        _nightly,
        "--store",
        "--today",
        "--grades",
        "--registrations",
        "--admin",
    )

    stream_parser = add_command("stream", _stream, "--store")
    stream_parser.add_argument("name", choices=_STREAM_INPUTS)
    stream_parser.add_argument("--input", required=True)
    stream_parser.add_argument(
        "--every",
        help="a batch interval such as '1 minute'; without one, catch up and stop",
    )
    add_command("write-through", _write_through, "--store")


def _add_reading_commands(add_command: Callable[..., ArgumentParser]) -> None:
    reports_parser = add_command("reports", _reports, "--store", "--output", "--today")
    reports_parser.add_argument("--course-id", type=int, required=True)
    reports_parser.add_argument("--teacher-id", type=int, required=True)
    reports_parser.add_argument(
        "--title", required=True, help="a term that course titles contain"
    )
    reports_parser.add_argument(
        "--email", required=True, help="the student whose transcript to list"
    )
    reports_parser.add_argument("--top", type=int, default=10)

    learn_parser = add_command("learn", _learn, "--store", "--output", "--today")
    learn_parser.add_argument(
        "model", choices=("dropout", "grade", "course-size", "suggestions", "segments")
    )
    learn_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the first day to predict; by default today",
    )
    learn_parser.add_argument(
        "--use-all",
        action="store_true",
        help="hold no course out of the suggestions' training data",
    )

    add_command("sql", _sql, "--store", "--param").add_argument("statement")
    add_command("inspect", _inspect, "--store").add_argument("table", nargs="?")

    query_parser = add_command("query", _query, "--data", "--param")
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:31}{query.__doc__}" for name, query in saved_queries().items()
    )
    query_parser.add_argument(
        "name", choices=saved_queries(), metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--output", help="a store in which to publish the whole result"
    )
