"""CSV ingestion into raw tables, with every rejected line quarantined.

Spark's CSV reader does not expose line numbers and silently repairs stray quotes. Files are
therefore read as splittable text, and each line is validated against RFC 4180 independently, so
that a malformed line cannot affect other lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    count,
    first,
    is_valid_utf8,
    left,
    length,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring,
    transform,
    url_decode,
    when,
)

from loanlens.functions.columns import translate_code
from loanlens.session import run_concurrently
from loanlens.sources.schemas import FEED_COLUMNS, SCHEMAS
from loanlens.storage.files import Folder
from loanlens.storage.scratch import materialize
from loanlens.storage.table import StoredTable

RISK_BANDS_FILE = "risk_bands.csv"
UNKNOWN_FEED = "unknown"
REJECTED_OUTCOMES = ("bad_header", "malformed")

# Matches one RFC 4180 field, quoted or unquoted, without line breaks.
_FIELD_PATTERN = r'(?:"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'


def _scan_text(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read lines under `csv_dir` with their file `block` and a `position` increasing within it."""
    text_df = spark.read.text(csv_dir, lineSep="\n", recursiveFileLookup=True)
    prefix_pattern = (
        rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{Folder(spark, csv_dir).depth()}}}/"
    )
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    feed = regexp_substr("path", lit("|".join(FEED_COLUMNS)))
    headers = {name: ",".join(columns) for name, columns in FEED_COLUMNS.items()}
    return (
        text_df.select(
            regexp_replace("_metadata.file_path", prefix_pattern, "").alias("path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            stripped_line.alias("line_text"),
        )
        .filter(col("path") != RISK_BANDS_FILE)
        .withColumn("feed", coalesce(feed, lit(UNKNOWN_FEED)))
        .withColumn(
            "is_header", col("line_text") == translate_code("feed", headers, None)
        )
    )


def read_lines(csv_dir: str, archive: StoredTable) -> DataFrame:
    """Read lines under `csv_dir` as `file_name`, `line_no`, `feed`, `header_ok` and `line_text`.

    The feed is inferred from the file path, such as `raw_payments_0412.csv` or
    `raw_payments/april.csv`. Large files are read in parallel blocks, and per-block line counts
    convert positions to line numbers without sorting. Split boundaries depend on the number of
    executors at read time, so the files are scanned only once and persisted to `archive`.
    """
    archive.replace(_scan_text(archive.spark, csv_dir))
    lines_df = archive.read()

    start = F.min("position")
    first_header = F.min(when(col("is_header"), col("position")))
    block_stats_df = lines_df.groupBy("path", "block").agg(
        start.alias("start"),
        count("*").alias("size"),
        first_header.eqNullSafe(start).alias("starts_with_header"),
    )
    file_window = Window.partitionBy("path").orderBy("block")
    offsets_df = block_stats_df.select(
        "path",
        "block",
        url_decode(replace("path", lit("+"), lit("%2B"))).alias("file_name"),
        first("starts_with_header").over(file_window).alias("header_ok"),
        (F.sum("size").over(file_window) - col("size") - col("start") + 1).alias(
            "shift"
        ),
    )
    line_no = (col("position") + col("shift")).alias("line_no")
    # Materialize the offsets so that Spark knows their size and can broadcast them if small.
    return lines_df.join(materialize(offsets_df), ["path", "block"]).select(
        "file_name", line_no, "feed", "header_ok", "line_text"
    )


def _parse_fields(line: Column) -> Column:
    """Parse a well-formed CSV record into an array of values, with empty values as null."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    values = when(line.contains('"'), transform(raw_fields, unquote))
    return transform(values.otherwise(split(line, ",")), lambda v: when(v != "", v))


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Assign an `outcome` to each line after the header, and parse `fields` for `loaded` lines.

    The other outcomes are `bad_header` (for the whole file), `blank` and `malformed`.
    """
    line = col("line_text")
    is_well_formed = lit(False)
    for feed, columns in FEED_COLUMNS.items():
        pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(columns) - 1}}}\z"
        is_well_formed = when(col("feed") == feed, line.rlike(pattern)).otherwise(
            is_well_formed
        )
    outcome = (
        when(~col("header_ok"), "bad_header")
        .when(line == "", "blank")
        .when(is_well_formed & is_valid_utf8(line), "loaded")
        .otherwise("malformed")
    )
    classified_df = lines_df.filter(col("line_no") > 1).withColumn("outcome", outcome)
    is_loaded = col("outcome") == "loaded"
    return classified_df.select(
        "file_name",
        "line_no",
        "feed",
        "outcome",
        when(is_loaded, _parse_fields(line)).alias("fields"),
        when(~is_loaded, line).alias("line_text"),
    )


def read_risk_bands(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained risk bands CSV. Any malformed input fails the load."""
    reader = spark.read.schema(SCHEMAS["risk_bands"])
    return reader.csv(
        path, header=True, enforceSchema=False, mode="FAILFAST", escape='"'
    )


def load_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    raw_dir: str,
    risk_bands: DataFrame | None = None,
    map_to_source: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Overwrite the raw tables in `raw_dir` from the CSV files under `csv_dir`.

    `raw_dir` can then be opened as `Feeds`. Also writes `delivered_lines` and a `quarantine` table
    with the file name, line number and text of each rejected line. Returns each line's outcome.
    `risk_bands` defaults to the contents of `risk_bands.csv`. Files have no arrival timestamp, so
    `received_at` is the load time.

    If files were renamed or repacked in transit, `map_to_source` maps the output of `read_lines`
    back to the sender's original `file_name` and `line_no`.
    """
    raw_folder = Folder(spark, raw_dir)
    if risk_bands is None:
        risk_bands = read_risk_bands(
            spark, Folder(spark, csv_dir).child(RISK_BANDS_FILE)
        )
    bands_df = risk_bands.withColumn("band_id", col("band_id").cast("int"))
    StoredTable(spark, raw_folder.child("risk_bands")).replace(bands_df)

    archive = StoredTable(
        spark, raw_folder.child("delivered_lines"), partition_by="feed"
    )
    lines_df = read_lines(csv_dir, archive)
    outcomes_df = classify_lines(
        materialize(map_to_source(lines_df)) if map_to_source else lines_df
    )
    tables = {
        "quarantine": outcomes_df.filter(col("outcome").isin(*REJECTED_OUTCOMES)).drop(
            "fields"
        )
    }
    now_utc = convert_timezone(None, lit("UTC"), localtimestamp())
    for feed, columns in FEED_COLUMNS.items():
        values = [col("fields")[i].alias(name) for i, name in enumerate(columns)]
        valid_df = outcomes_df.filter(
            (col("feed") == feed) & (col("outcome") == "loaded")
        )
        tables[feed] = valid_df.select(*values, now_utc.alias("received_at"))

    def write_table(name: str) -> None:
        StoredTable(spark, raw_folder.child(name)).replace(tables[name])

    run_concurrently(spark, write_table, list(tables))
    return outcomes_df.drop("line_text")
