"""Archived log files read as lines, in batch or as a stream of new files.

Lines are cut at ``\\n`` and kept byte for byte: a byte-order mark at the start
of a file, empty lines and repeated lines all stay. Spark's text reader drops a
byte-order mark at the start of a file, so the exact scan reads each file as one
binary value and splits it inside the task; a file is then the unit of work,
which suits rotated hourly logs. :func:`scan_text_lines` is the splittable
alternative for very large files whose leading mark does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of Spark's binaryFile source.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _relative_name(path: Column, root: str) -> Column:
    """The file path relative to ``root``; ``root`` may be a plain path or a URI."""
    base = root.rstrip("/")
    if "://" in base:
        authority_and_path = base.split("://", 1)[1].split("/", 1)
        if len(authority_and_path) == 1:
            # A bucket or host root: drop the scheme and authority only.
            return F.regexp_replace(path, "^[^:/]+://[^/]+/", "")
        base = "/" + authority_and_path[1]
    elif base.startswith("file:"):
        base = base[len("file:"):]
    return F.regexp_replace(path, "^.*?\\Q" + base + "/\\E", "")


def lines_of_files(files: DataFrame, root: str) -> DataFrame:
    """``file_name, line`` of a ``binaryFile`` frame, one row per line.

    A final ``\\n`` ends the last line rather than starting an empty one, as with
    any line reader. A byte that is not UTF-8 spoils its own line only: it becomes U+FFFD.
    """
    text = F.col("content").cast("string")
    pieces = F.split(text, "\n", -1)
    # Drop the empty piece after a final line terminator (and the one piece of an empty file).
    pieces = F.when(F.get(pieces, F.size(pieces) - 1) == F.lit(""), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(
        pieces
    )
    return files.select(_relative_name(F.col("path"), root).alias("file_name"), F.explode(pieces).alias("line"))


def scan_log_files(spark: SparkSession, root: str, pattern: str = "*.log") -> DataFrame:
    """Every line of every file under ``root`` whose name matches ``pattern``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return lines_of_files(files, root)


def stream_log_files(spark: SparkSession, root: str, pattern: str = "*.log", max_files_per_trigger: int | None = None):
    """New files under ``root`` as a stream of ``file_name, line``; each file is read once."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return lines_of_files(reader.load(root), root)


def scan_text_lines(spark: SparkSession, root: str, pattern: str = "*.log") -> DataFrame:
    """Splittable line scan with Spark's text reader (drops a leading byte-order mark of a file)."""
    df = (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .text(root)
    )
    return df.select(_relative_name(F.input_file_name(), root).alias("file_name"), F.col("value").alias("line"))
