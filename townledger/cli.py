"""The command line: one subcommand for each job that a scheduler would run."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from townledger import schemas
from townledger.errors import (
    ConfigurationError,
    DamagedFilesError,
    TownLedgerError,
    UnfitInputError,
)
from townledger.geometry.mesh import convert_geojson
from townledger.income import integrity, monthly, releases
from townledger.income.publication import diff_release
from townledger.income.refresh import refresh_site, find_expired_files
from townledger.income.static_site import export_site
from townledger.queries import QUERIES
from townledger.records.places import flatten_places
from townledger.sources.ingest import FEEDS, ingest_downloads, read_ingested_tables
from townledger.sources.place_lists import SOURCE_PLACE_SCHEMA
from townledger.storage import read_current
from townledger.streaming import totals

# The settings that the jobs are tuned for.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A monthly run generates more than the default 100 classes, and would compile many of them again and again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1, after saying why, if the job cannot go on."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("townledger").setLevel(logging.INFO)

    builder = SparkSession.builder.appName("townledger").config(map=SPARK_CONF)
    spark = (builder.master(args.master) if args.master else builder).getOrCreate()
    try:
        args.command(spark, args)
    except (TownLedgerError, PySparkException) as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    return 0


def read_places_json(spark: SparkSession, path: str) -> DataFrame:
    """The official list of municipalities, a JSON array, as the raw ``places`` table."""
    published = StructType.fromDDL(f"struct<{SOURCE_PLACE_SCHEMA}>")
    places = spark.read.schema(published).json(path, multiLine=True, mode="FAILFAST")
    return places.select(
        struct("*").cast(StructType.fromDDL(schemas.PLACES_SCHEMA)).alias("place")
    ).select("place.*")


def read_csv_with_header(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """A UTF-8 comma CSV, such as the alias list or a summary sheet, as a raw table. Columns go by name."""
    rows = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    schema = StructType.fromDDL(layout)
    if missing := [name for name in schema.names if name not in rows.columns]:
        raise UnfitInputError(
            f"{path} lacks the columns {', '.join(missing)}; it has {', '.join(rows.columns)}"
        )
    return rows.select([col(field.name).cast(field.dataType) for field in schema])


def _read_reference_tables(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    """The small raw tables that have an option of their own."""
    tables = {"places": read_places_json(spark, args.places)} if args.places else {}
    for name in ("place_aliases", "control_totals"):
        if path := getattr(args, name, None):
            tables[name] = read_csv_with_header(
                spark, path, schemas.TABLE_SCHEMAS[name]
            )
    return tables


def _load_inputs(spark: SparkSession, args: argparse.Namespace) -> monthly.Inputs:
    """Each raw table from its own option, else from the ingested files, else from the data folder."""
    tables = (
        read_ingested_tables(spark, args.warehouse) if args.ingested else {}
    ) | _read_reference_tables(spark, args)
    return (
        monthly.Inputs.from_folder(spark, args.data, **tables)
        if args.data
        else monthly.Inputs.of(spark, **tables)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a copy of the published files and read the new ones into tables of records."""
    ingest_downloads(
        spark,
        args.inbox,
        args.warehouse,
        args.period,
        args.feeds,
        args.force,
        args.strict,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Release the months whose ingested files, places or links by alias have changed since their last release."""
    aliases, places = map(
        _read_reference_tables(spark, args).get, ("place_aliases", "places")
    )
    refresh = refresh_site(
        spark, args.warehouse, aliases, places, args.strict, args.rebuild
    )
    print(f"rebuilt: {', '.join(refresh.rebuilt) or 'nothing'}")
    if refresh.stopped:
        raise UnfitInputError(f"input is lacking for {', '.join(refresh.stopped)}")


def _releases(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the readable releases, or show what one of them changed."""
    catalogue = releases.Catalogue(spark, args.warehouse)
    if args.changes:
        rows = diff_release(catalogue, args.changes, args.release).orderBy(
            F.abs("massa_change").desc(), "cod_ibge"
        )
    else:
        rows = catalogue.history()
    rows.show(args.rows, truncate=False)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make an earlier release of a month public again, unless its files are damaged."""
    integrity.require_intact(
        releases.Catalogue(spark, args.warehouse), [(args.period, args.release)]
    )
    print(
        f"{args.period}: release {releases.restore_release(spark, args.warehouse, args.period, args.release)}"
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hash the files of all readable releases again, and list those that are not as they were published."""
    files = integrity.verify_checksums(releases.Catalogue(spark, args.warehouse))
    doubtful = files.filter(col("status") != integrity.INTACT)
    doubtful.orderBy(doubtful.columns).show(args.rows, truncate=False)
    if n_doubtful := doubtful.count():
        raise DamagedFilesError(
            f"{n_doubtful} of {files.count()} files could not be verified"
        )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a folder for a static host up to the current releases, and print the edition that its page should load."""
    print(export_site(releases.Catalogue(spark, args.warehouse), args.target).path)


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give up superseded releases and table versions, and print the folders and files that may now be deleted."""
    for folder in releases.expire(
        spark, args.warehouse, timedelta(days=args.days)
    ).left:
        print(folder)
    for copy in find_expired_files(
        releases.Catalogue(spark, args.warehouse), timedelta(days=args.days)
    ).toLocalIterator():
        print(copy.path)


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the chosen sources of one period; the next run publishes it again."""
    inputs = _load_inputs(spark, args)
    monthly.refresh_sources(
        inputs,
        args.warehouse,
        args.period,
        args.year,
        args.sources,
        args.skip_jobs,
        not args.lenient,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take one period from records to published files, going on from its last finished stage."""
    if not monthly.run_month(
        _load_inputs(spark, args),
        args.warehouse,
        args.period,
        args.year,
        args.until,
        args.rebuild,
    ):
        raise UnfitInputError(f"{args.period} does not pass the ingest gate")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every period that is not published yet, in order."""
    outcomes = monthly.backfill(
        _load_inputs(spark, args), args.warehouse, args.limit, args.at_once
    )
    outcomes.orderBy("period").show(args.rows, truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer one of the ready-made questions, from raw tables or from a published warehouse."""
    query = QUERIES[args.name]
    options = (
        {"warehouse": args.warehouse}
        if "warehouse" in inspect.signature(query).parameters
        else {}
    )
    if not (args.data or options.get("warehouse")):
        raise ConfigurationError(f"{args.name} needs --data")
    result = query(spark, args.data or args.warehouse, **options)
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(args.rows, truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep totals current as Parquet files arrive."""
    trigger = (
        {"processingTime": args.interval}
        if args.interval
        else totals.AVAILABLE_NOW_TRIGGER
    )
    options = {
        "inbox": args.inbox,
        "folder": args.state,
        "files_per_batch": args.files_per_batch,
        "trigger": trigger,
    }
    if args.name == "deliveries":
        query = totals.stream_benefit_deliveries(spark, **options)
    elif args.name == "welfare":
        query = totals.stream_welfare_restatement(spark, **options)
    elif not args.data:
        raise ConfigurationError(
            f"the {args.name} stream needs --data, for the list of places"
        )
    else:
        dimension = flatten_places(
            spark.read.schema(schemas.PLACES_SCHEMA).parquet(
                f"{args.data}/places.parquet"
            )
        )
        if args.name == "payroll":
            query = totals.stream_payroll(spark, dimension=dimension, **options)
        else:
            aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
                f"{args.data}/place_aliases.parquet"
            )
            query = totals.stream_benefit_allocation(
                spark, dimension=dimension, aliases=aliases, **options
            )
    query.awaitTermination()
    read_current(spark, f"{args.state}/totals").show(args.rows, truncate=False)


def _mesh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn GeoJSON boundaries into compact TopoJSON, and list the files and features that had to be left out."""
    convert_geojson(spark, args.geojson, args.output, args.code_property).show(
        args.rows, truncate=False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="townledger", description="Where each municipality's income comes from."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *parents: argparse.ArgumentParser, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.removeprefix("_"),
            help=command.__doc__,
            description=command.__doc__,
            parents=parents,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(command=command)
        return options

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="the root folder of the stored tables"
    )

    lists = argparse.ArgumentParser(add_help=False, parents=[stored])
    lists.add_argument(
        "--places",
        help="the official list of municipalities, as JSON; by default the landed one",
    )
    lists.add_argument("--place-aliases", help="the list of former place names, as CSV")

    inputs = argparse.ArgumentParser(add_help=False, parents=[lists])
    inputs.add_argument(
        "--data",
        help="a folder of raw Parquet tables, for those not given in another way",
    )
    inputs.add_argument(
        "--ingested",
        action="store_true",
        help="use the records that the ingest command stored",
    )
    inputs.add_argument(
        "--control-totals",
        help="the pension agency's summary sheets, as CSV; by default those landed",
    )

    month = argparse.ArgumentParser(add_help=False, parents=[inputs])
    month.add_argument("--period", required=True, help="the month, as YYYYMM")
    month.add_argument(
        "--year", help="the year of jobs and population; by default the period's"
    )

    options = add(_ingest, stored)
    options.add_argument(
        "--inbox", required=True, help="a folder of <feed>/<period>/<file>"
    )
    options.add_argument(
        "--period",
        help="take only this month's files and its year's, leaving the rest as stored",
    )
    options.add_argument("--feeds", nargs="+", choices=FEEDS, default=list(FEEDS))
    options.add_argument(
        "--strict",
        action="store_true",
        help="keep the stored records if the new ones fail the gate",
    )
    options.add_argument(
        "--force",
        action="store_true",
        help="let a new download replace a held copy of the same size",
    )

    options = add(_silver, month)
    options.add_argument(
        "--sources", nargs="+", choices=monthly.SOURCES, default=monthly.SOURCES
    )
    options.add_argument(
        "--skip-jobs", action="store_true", help="leave out the employment register"
    )
    options.add_argument(
        "--lenient",
        action="store_true",
        help="go on despite unreadable or missing input",
    )

    options = add(_run, month)
    options.add_argument(
        "--until",
        choices=monthly.STAGES,
        default=monthly.STAGES[-1],
        help="the last stage to run",
    )
    options.add_argument(
        "--rebuild",
        action="store_true",
        help="build a new release even if the period has one",
    )

    options = add(_backfill, inputs)
    options.add_argument(
        "--limit", type=int, help="stop after publishing this many periods"
    )
    options.add_argument(
        "--at-once", type=int, default=1, help="how many months to build side by side"
    )

    options = add(_refresh, lists)
    options.add_argument(
        "--strict",
        action="store_true",
        help="do not release a month in which a feed has no rows",
    )
    options.add_argument(
        "--rebuild",
        action="store_true",
        help="release all months anew, restored ones too",
    )

    options = add(_releases, stored)
    options.add_argument(
        "--changes",
        metavar="PERIOD",
        help="compare a release of this month with the one before it",
    )
    options.add_argument(
        "--release",
        type=int,
        help="the number of that release; by default the current one",
    )

    options = add(_restore, stored)
    options.add_argument("--period", required=True, help="the month, as YYYYMM")
    options.add_argument(
        "--release",
        type=int,
        required=True,
        help="the number of the release to bring back",
    )

    add(_verify, stored)

    options = add(_export, stored)
    options.add_argument(
        "--target", required=True, help="the folder that the host serves"
    )

    options = add(_expire, stored)
    options.add_argument(
        "--days",
        type=float,
        default=releases.DEFAULT_RETENTION.days,
        help="how long to keep them",
    )

    summaries = (
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    options = add(_query, epilog="queries:\n" + "\n".join(summaries))
    options.add_argument("name", choices=QUERIES, metavar="name")
    options.add_argument(
        "--data",
        help="the folder of raw Parquet tables; a published panel spares the record tables",
    )
    options.add_argument(
        "--warehouse",
        help="where the query finds the published panel, and stores its own tables",
    )
    options.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are printed",
    )
    options.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )

    options = add(_stream)
    options.add_argument(
        "name", choices=("deliveries", "benefits", "welfare", "payroll")
    )
    options.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    options.add_argument(
        "--state",
        required=True,
        help="the job's own folder, for its checkpoint and totals",
    )
    options.add_argument(
        "--data",
        help="the folder that holds the places and aliases, if the job needs them",
    )
    options.add_argument("--files-per-batch", type=int, default=totals.FILES_PER_BATCH)
    options.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, the job stops when it has caught up",
    )

    options = add(_mesh)
    options.add_argument(
        "--geojson", required=True, help="a feature collection, or a folder of them"
    )
    options.add_argument(
        "--code-property",
        default="codarea",
        help="the property that holds the place code",
    )
    options.add_argument("--output", required=True, help="a new folder")
    return parser
