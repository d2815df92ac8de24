"""Headered CSV input and output that round-trips text exactly.

Spark's CSV defaults lose information: the writer trims outer spaces from
names and values, the reader misreads doubled quotes, and timestamps keep
only milliseconds. The options below keep every character and every
microsecond. ``multiLine`` is on because fields may hold line breaks; a
multi-line CSV file is read by one task, so parallelism comes from the
number of files, so ``write_csv`` limits the rows of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


# Rows of a written file at most.
FILE_ROWS = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV files, without an index.

    NULL is an empty unquoted field, an empty string a quoted empty field,
    and fields holding separators, quotes or line breaks are quoted with inner
    quotes doubled. Outer spaces are kept without quotes. A partition of more
    than ``FILE_ROWS`` rows becomes several files, as each is read by one task.
    """
    (
        df.write.format("csv")
        .options(**CSV_OPTIONS)
        .option("maxRecordsPerFile", FILE_ROWS)
        .option("quoteAll", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .mode("errorifexists")
        .save(path)
    )


# On reading, the parser maps an unquoted empty field to the null marker and a
# quoted empty field ("") to the empty value. A marker no text field holds (a
# NUL character) keeps the two apart: only unquoted empty fields become NULL.
READ_NULL_MARKER = "\u0000"
READ_OPTIONS = {"nullValue": READ_NULL_MARKER, "emptyValue": ""}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    drop_index: bool = False,
) -> DataFrame:
    """Read headered CSV files.

    With ``schema`` the declared types are used and nothing is inferred;
    without it Spark infers types from the whole text. Column names are kept
    exactly as in the header. ``drop_index`` removes an unnamed row-index
    column ``_c0`` when the files carry one.
    """
    reader = spark.read.format("csv").options(**CSV_OPTIONS).options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.load(path)
    if drop_index and "_c0" in df.columns:
        df = df.drop("_c0")
    return df


def read_csv_with_quarantine(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Parse CSV files with a declared schema and flag unreadable records.

    Returns the schema's columns plus ``_source_file`` and ``_raw_record``;
    ``_raw_record`` is NULL for every record that fits the schema and holds
    the raw text of any record whose field count or values do not.
    """
    corrupt = "_raw_record"
    parse_schema = StructType(list(schema.fields) + [StructField(corrupt, StringType(), True)])
    df = (
        spark.read.format("csv")
        .options(**CSV_OPTIONS)
        .options(**READ_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt)
        .schema(parse_schema)
        .load(path)
    )
    return df.withColumn("_source_file", F.input_file_name())
