"""Landing-zone files: listing, charset decoding and line splitting.

A file frame has Spark's ``binaryFile`` schema: ``path, modification_time,
length, content``. ``read_landing`` produces it from a folder; a table of
captured files with the same columns works the same way. Decoding uses the
JVM's charsets through ``decode``, so no Python runs per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widecol.functions.text import split_lines, utf8_text
from widecol.session import enable_legacy_charsets, stage

DATE_FOLDER = "/landing/[^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_landing(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every file under ``path`` as ``path, modification_time, length, content``."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``value`` (one row per line)."""
    return spark.read.text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, line_no, line``: every line of the text files at any depth under ``path``, with its place in its file.

    Lines end at LF, CR or CRLF, and a final break starts no further line. Text
    is UTF-8; invalid bytes become U+FFFD and a byte order mark at the start of
    a file is dropped. Files and folders whose names start with '_' or '.' are
    not read. ``path`` in the result is the file's full URI.

    Spark cuts long files into splits, and each task numbers the lines of its
    splits. The lines are stored with those numbers, so that one small table,
    the lines in each split, then gives every split its first line number.
    """
    read = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = stage(
        read.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_place"),
            utf8_text("value").alias("line"),
        ),
        "text-lines",
    )
    splits = lines.groupBy("path", "_split").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    place = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return lines.join(splits, ["path", "_split"]).select("path", place.alias("line_no"), "line")


def write_lines(df: DataFrame, path: str, columns: list[str], sep: str = " ") -> None:
    """Save rows as text lines, the columns joined by ``sep`` (e.g. ``key value``)."""
    df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def file_name(path: Column | str = "path") -> Column:
    """The last path component (the file name)."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, "[^/]*$", 0)


def parent_folder(path: Column | str = "path") -> Column:
    """The path up to its last '/', excluded."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, "^(.*)/[^/]*$", 1)


def data_files(files: DataFrame) -> DataFrame:
    """Files whose name does not start with '_' or '.' (markers, temporaries, hidden)."""
    return files.where(~file_name().rlike("^[_.]"))


def files_under(files: DataFrame, fragment: str) -> DataFrame:
    """Data files whose path contains ``fragment`` at any depth."""
    return data_files(files).where(F.col("path").contains(fragment))


def decoded_lines(files: DataFrame, charset: str) -> DataFrame:
    """``path, line_no, line``: each file decoded with ``charset`` and cut into lines.

    Lines end at LF; a CR before an LF is dropped; a final break adds no
    line; an empty file has none. Bytes that the charset does not know become
    U+FFFD.
    """
    if charset.upper().replace("-", "") not in ("UTF8", "USASCII", "ISO88591", "UTF16", "UTF16BE", "UTF16LE", "UTF32"):
        enable_legacy_charsets(files.sparkSession)
    text = F.decode(F.col("content"), charset)
    exploded = files.select("path", F.posexplode(split_lines(text)).alias("_i", "line"))
    return exploded.select("path", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def folder_contents(files: DataFrame, folder_pattern: str = DATE_FOLDER) -> DataFrame:
    """``folder, path, content`` of non-empty data files lying directly in folders matching the pattern.

    Content is decoded as UTF-8 with invalid sequences replaced by U+FFFD;
    deeper sub-folders do not match the pattern and are not read.
    """
    f = data_files(files).withColumn("folder", parent_folder())
    f = f.where(F.col("folder").rlike(folder_pattern) & (F.octet_length("content") > 0))
    return f.select("folder", "path", utf8_text("content").alias("content"))
