"""Landing files: text lines and declared delimited tables.

Landing folders hold plain text; a job either reads every line (``spark.read.text``) or
declares the folder as a CSV table with an explicit schema and registers it for SQL.
Nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEVICE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("platform_name", T.StringType()),
        T.StructField("is_first_day", T.StringType()),
        T.StructField("project", T.StringType()),
    ]
)

# Options that keep every field as written: no trimming, doubled quotes inside quotes.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as column ``value``. Lines end at
    ``\n`` only, so a carriage return before it stays part of the line."""
    return spark.read.option("lineSep", "\n").text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New landing text files under ``path`` as a stream of lines (ending at ``\n`` only)."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def declared_csv_table(spark: SparkSession, path: str, name: str, schema: T.StructType = DEVICE_CSV_SCHEMA, sep: str = ",") -> DataFrame:
    """Declare the delimited files under ``path`` as view ``name`` with ``schema``."""
    df = spark.read.schema(schema).options(**{**CSV_OPTIONS, "sep": sep}).csv(path)
    df.createOrReplaceTempView(name)
    return df


def csv_fields(line: Column, schema: T.StructType = DEVICE_CSV_SCHEMA, sep: str = ",") -> Column:
    """The fields of one delimited line under standard CSV quoting, as a struct. The CSV
    reader gives null for an empty field, so pair it with :func:`csv_field_count` to tell
    an empty field from a missing one."""
    return F.from_csv(line, schema.simpleString()[len("struct<"):-1].replace(":", " "), {**CSV_OPTIONS, "sep": sep})


def csv_field_count(line: Column, sep: str = ",") -> Column:
    """Number of fields of a delimited line: separators outside quoted fields, plus one. A
    quote opens a quoted field only at the start of a field. The possessive pattern neither
    backtracks nor recurses, however long the field is."""
    mark = "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep
    unquoted = F.regexp_replace(line, rf'(?:^|(?<={mark}))"[^"]*+(?:""[^"]*+)*+"', "")
    return F.size(F.split(unquoted, mark, -1))
