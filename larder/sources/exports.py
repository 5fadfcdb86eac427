"""Load the input tables from a warehouse's CSV exports."""

import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import from_epoch
from larder.session import run_concurrently
from larder.sources.folders import materialized, create_scratch_folder, scratch_scope
from larder.sources.schemas import SCHEMAS, to_ddl, require_columns
from larder.sources.versions import publish

log = logging.getLogger(__name__)

ORDER_TABLES = ("places", "food_orders", "order_items")
PURCHASE_TABLES = ("catalog_items", "user_events")
_RAW_RECORD_COLUMN = "_raw_record"

# RFC 4180 with a header: embedded quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator (CRLF or LF) from the export's header."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _read_export(
    spark: SparkSession, path: str, table: str, line_end: str | None
) -> DataFrame:
    """Read a CSV export with its declared schema, keeping the raw text of malformed records.

    An empty field is null, and a quoted empty field is the empty string. Spark distinguishes them
    only if ``nullValue`` is non-empty, so it is set to a sentinel that cannot occur in the data.
    Multiline parsing limits each file to one task, so export large tables as multiple files.
    """
    line_end = line_end or _detect_line_separator(spark, path)
    options = {
        **CSV_DIALECT,
        "multiLine": True,
        "lineSep": line_end,
        "nullValue": uuid.uuid4().hex,
    }
    header = [name.lower() for name in spark.read.options(**options).csv(path).columns]
    require_columns(table, header)
    columns = {name: SCHEMAS[table].get(name, "string") for name in header}
    return (
        spark.read.options(
            **options, enforceSchema=False, columnNameOfCorruptRecord=_RAW_RECORD_COLUMN
        )
        .schema(to_ddl(columns | {_RAW_RECORD_COLUMN: "string"}))
        .csv(path)
    )


def _load_table(records: DataFrame, table: str, output: str) -> DataFrame:
    records = materialized(records)
    rejected_df = records.select(F.col(_RAW_RECORD_COLUMN).alias("record")).dropna()
    rejected_count = publish(rejected_df, f"{output}/{table}_rejected").count()
    if rejected_count:
        log.warning(
            "%d record(s) of %s do not fit; see %s_rejected",
            rejected_count,
            table,
            table,
        )
    valid_df = records.filter(F.col(_RAW_RECORD_COLUMN).isNull()).select(
        *SCHEMAS[table]
    )
    if "created" in valid_df.columns:
        valid_df = valid_df.withColumn("created", from_epoch(F.col("created")))
    return publish(valid_df, f"{output}/{table}")


def _load_tables(
    spark: SparkSession,
    tables: Sequence[str],
    source: str,
    output: str | None,
    line_end: str | None,
) -> dict[str, DataFrame]:
    output = output or create_scratch_folder(spark)
    load_tasks = [
        partial(
            _load_table,
            _read_export(spark, f"{source}/{table}.csv", table, line_end),
            table,
            output,
        )
        for table in tables
    ]
    with scratch_scope(spark):
        return dict(zip(tables, run_concurrently(spark, *load_tasks)))


def load_order_exports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Load the CSV exports of places, orders and order lines into typed tables.

    ``source`` contains ``<table>.csv``, each a file or a folder of files. All headers are validated
    before anything is written. The tables are published to ``output``, replacing earlier versions,
    and malformed records go to ``<table>_rejected``. Any demand job can use ``output`` as a source.
    ``line_end`` is detected from each header by default. Returns the loaded order lines.
    """
    return _load_tables(spark, ORDER_TABLES, source, output, line_end)["order_items"]


def load_purchase_exports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Load the CSV exports of the catalog and the purchase events into typed tables.

    Works like ``load_order_exports`` and may share its ``output``. Returns the loaded events.
    """
    return _load_tables(spark, PURCHASE_TABLES, source, output, line_end)["user_events"]
