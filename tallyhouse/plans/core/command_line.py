"""Command-line options shared by the nightly table jobs."""

from argparse import ArgumentParser, Namespace

from tallyhouse.application import add_catalog_option, start_application
from tallyhouse.sources.warehouse import Warehouse


def build_job_parser(description: str, database: str = "default") -> ArgumentParser:
    """Build an argument parser with a job's source and target options."""
    parser = ArgumentParser(description=description)
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source-database", help="database of the inputs (default: the current)"
    )
    source_group.add_argument(
        "--data-dir", help="read the inputs from <table>.parquet in this folder"
    )
    parser.add_argument(
        "--database", default=database, help="target (default: %(default)s)"
    )
    parser.add_argument("--location", help="folder of the target database's tables")
    add_catalog_option(parser)
    return parser


def open_databases(
    options: Namespace, app_name: str, *input_tables: str
) -> tuple[Warehouse, Warehouse]:
    """Open the configured source and target databases in the application's Spark session."""
    spark = start_application(app_name, options.hive)
    if options.data_dir:
        source = Warehouse.of_inputs(spark, options.data_dir, *input_tables)
    else:
        source_database = options.source_database or spark.catalog.currentDatabase()
        source = Warehouse(spark, spark.catalog.getDatabase(source_database).name)
    return source, Warehouse(spark, options.database, options.location)
