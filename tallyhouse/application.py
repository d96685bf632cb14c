"""Logging and SparkSession setup shared by all entry points."""

import logging
from argparse import ArgumentParser

from pyspark.sql import SparkSession


def add_catalog_option(parser: ArgumentParser) -> None:
    """Add the ``--hive`` flag, whose value should be passed to `start_application`."""
    parser.add_argument(
        "--hive",
        action="store_true",
        help="open the persistent Hive catalog (default: the catalog that the session is set to)",
    )


def start_application(app_name: str, enable_hive: bool = False) -> SparkSession:
    """Enable the library's INFO logging and return a SparkSession with the submitted config."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(app_name)
    return (builder.enableHiveSupport() if enable_hive else builder).getOrCreate()
