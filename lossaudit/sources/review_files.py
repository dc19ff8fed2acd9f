"""File sources and sinks of the review workflow.

* ``read_review_files``: a folder tree of exported sheets (CSV), all text,
  with the source path, skipping lock files.
* ``write_cohort`` / ``read_cohort``: the ';'-separated UTF-8 cohort file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..session import fresh_dir
from .tables import SCHEMAS

log = logging.getLogger(__name__)

COHORT_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.LongType()), T.StructField("state_date", T.DateType()),
    T.StructField("log", T.StringType()), T.StructField("com", T.StringType()),
    T.StructField("db_type", T.StringType()),
])


# The first record of a sheet, line breaks inside quoted cells included.
HEADER_RECORD = r'^\s*+[^"\r\n]*+(?:"[^"]*+"[^"\r\n]*+)*+[^\r\n]*+'


def sheet_width(sheets: DataFrame) -> int:
    """Columns of the widest sheet; commas inside quoted names may make it more, never less."""
    commas = F.length(F.regexp_replace(F.regexp_extract("value", HEADER_RECORD, 0), "[^,]+", ""))
    return (sheets.agg(F.max(commas)).first()[0] or 0) + 1


def read_review_files(spark: SparkSession, root: str, sheet: str | None = None) -> DataFrame:
    """All sheets under ``root`` as text rows shaped like the ``review_exports`` extract.

    Each sheet's first line names its columns, in any order and case; columns it lacks are NULL and unknown
    ones are left out. Empty cells are NULL, all other text stays as it is. ``source_file`` is the path
    relative to ``root``'s parent ``exports/`` folder; ``row_no`` is the sheet's own column of that name, or
    else the 1-based row below the header. Lock files (``~$...``) are never read.

    With ``sheet``, sheets lie one each in folders ``<sheet>=<name>``, as Spark writes a partitioned table, and
    ``source_file`` is that name. A sheet without a ticket_id column is reported and left out.
    """
    names = [f.name for f in SCHEMAS["review_exports"].fields if f.name not in ("source_file", "row_no")]
    reader = spark.read if sheet else spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "[!~]*.csv")
    cells = [f"c{i}" for i in range(sheet_width(reader.option("wholetext", True).text(root)))]
    # Spreadsheet exports double a quote inside a quoted cell and may break lines inside cells.
    df = (reader.option("encoding", "UTF-8").option("quote", '"').option("escape", '"').option("multiLine", True)
          .schema(T.StructType([T.StructField(c, T.StringType()) for c in cells])).csv(root))
    path = F.col("_metadata.file_path")
    rel = F.regexp_extract(path, r"(exports/.*)$", 1)
    source = F.col(sheet).cast("string") if sheet else F.when(rel == "", path).otherwise(rel)
    df = df.select(source.alias("source_file"), F.array(*cells).alias("cells"), F.monotonically_increasing_id().alias("_pos"))
    # Line order within one file: monotonically increasing ids follow the scan order.
    own = Window.partitionBy("source_file")
    header = F.transform(F.min_by("cells", "_pos").over(own), lambda c: F.lower(F.regexp_replace(c, r"^[\s\ufeff]+|\s+$", "")))
    df = df.withColumn("header", header).withColumn("_row", F.row_number().over(own.orderBy("_pos")) - 1)
    usable = F.array_contains("header", "ticket_id")
    report_unusable(df.where((F.col("_row") == 0) & ~F.coalesce(usable, F.lit(False))).select("source_file"))
    cell = lambda name: F.nullif(F.get("cells", F.array_position("header", F.lit(name)).cast("int") - 1), F.lit(""))
    row_no = F.coalesce(cell("row_no").try_cast("int"), F.col("_row").cast("int"))
    return df.where((F.col("_row") > 0) & usable).select("source_file", row_no.alias("row_no"), *(cell(n).alias(n) for n in names))


def report_unusable(sheets: DataFrame) -> None:
    """Writes the names of sheets without a ticket_id column to a table of their own and logs where it lies."""
    path = fresh_dir(sheets.sparkSession, "sheets-without-ticket-id")
    sheets.write.parquet(path)
    n = sheets.sparkSession.read.schema(sheets.schema).parquet(path).count()
    if n:
        log.error("%d sheets have no ticket_id column and are left out; they are listed in %s", n, path)


def write_cohort(cohort: DataFrame, path: str) -> None:
    """';'-separated UTF-8 text with a header and ISO dates, one file per partition."""
    (cohort.select("ticket_id", F.date_format("state_date", "yyyy-MM-dd").alias("state_date"), "log", "com",
                   "db_type")
     .write.mode("errorifexists").option("sep", ";").option("header", True).option("encoding", "UTF-8")
     .option("escape", '"').csv(path))


def read_cohort(spark: SparkSession, path: str, perimeter: str | None = None) -> DataFrame:
    """Reads a cohort file, casting id and date; optionally keeps one perimeter."""
    df = (spark.read.option("sep", ";").option("header", True).option("dateFormat", "yyyy-MM-dd")
          .option("escape", '"').option("multiLine", True).schema(COHORT_SCHEMA).csv(path))
    if perimeter is not None:
        df = df.filter(F.col("db_type") == perimeter)
    return df

