"""CSV and JSON exports, written by Spark tasks (no rows pass through the driver).

CSV follows the dashboard's export format: a header line, NULL as an empty field, a field with a
comma, double quote or line break enclosed in double quotes with inner quotes doubled, other
fields as they are (spaces kept).  Every column is formatted to text first, so the file does not
depend on the writer's number or date formatting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType, TimestampNTZType, TimestampType
from pyspark.sql.window import Window

from facility_analytics.sources.store import new_store_root

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as export text: decimals keep their scale, dates are yyyy-MM-dd."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif not isinstance(f.dataType, StringType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = True, partition_by: list[str] | None = None) -> str:
    """Write ``df`` (already in its export order) as CSV with a header.

    ``single_file`` writes one file through one task: right for the small exports (hospitals,
    states, runs).  Without it every task writes its own ordered part file, each with a header, and
    the parts in name order make up the export.  ``partition_by`` writes one folder per value.
    """
    out = as_text(df)
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_joined_csv(df: DataFrame, path: str, folder_column: str | None = None) -> str:
    """Write ``df`` (in its export order) as one CSV file, which many tasks format and one stream of bytes joins.

    Equal to ``write_csv`` with ``single_file``. With ``folder_column``, which must come first in the order, there is
    one file for each of its values, in a folder of its own. A file appears under its name only when it is whole.
    """
    spark = df.sparkSession
    parts = new_store_root(spark, "csv-parts")
    writer = as_text(df).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS | {"header": "false"})
    (writer.partitionBy(folder_column) if folder_column else writer).csv(parts)

    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    source, target = hadoop.fs.Path(parts), hadoop.fs.Path(path)
    source_files, target_files = source.getFileSystem(conf), target.getFileSystem(conf)
    if target_files.exists(target):
        raise FileExistsError(path)
    header = (",".join(c for c in df.columns if c != folder_column) + "\n").encode()
    folders = [source]
    if folder_column:
        folders = [f.getPath() for f in source_files.listStatus(source) if f.isDirectory()]
    for folder in folders:
        into = hadoop.fs.Path(target, folder.getName()) if folder_column else target
        names = [f.getPath().getName() for f in source_files.listStatus(folder)]
        unfinished = hadoop.fs.Path(into, "_joining.csv")
        out = target_files.create(unfinished, False)
        try:
            out.write(bytearray(header))
            # Part numbers grow a digit after 99,999.
            for name in sorted((n for n in names if n.startswith("part-")), key=lambda n: (len(n), n)):
                part = source_files.open(hadoop.fs.Path(folder, name))
                try:
                    hadoop.io.IOUtils.copyBytes(part, out, 1 << 20, False)
                finally:
                    part.close()
        finally:
            out.close()
        if not target_files.rename(unfinished, hadoop.fs.Path(into, "part-00000.csv")):
            raise OSError(f"could not name the joined file in {into}")
    source_files.delete(source, True)
    return path


def read_csv_text(spark: SparkSession, path: str, columns: list[str], partition_columns: list[str] | None = None) -> DataFrame:
    """Read an export back with every field as text; an empty field reads as an empty string."""
    names = columns + (partition_columns or [])
    fields = [StructField(c, StringType()) for c in names]
    raw = spark.read.schema(StructType(fields)).options(**CSV_READ_OPTIONS).csv(path)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in names])


def read_joined_csv(spark: SparkSession, path: str, columns: list[str], folder_column: str | None = None) -> DataFrame:
    """Read joined files back as :func:`read_csv_text` does, in their order, with many tasks sharing each file.

    A field may hold line breaks, so a line is a record only if it begins and ends outside of quotes. That follows
    from the number of lines before it that have an odd number of quotes; the lines of a broken record are put together.
    """
    folder = [folder_column] if folder_column else []
    raw = spark.read.schema(StructType([StructField(c, StringType()) for c in ["value", *folder]])).text(path, lineSep="\n")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = raw.select(
        "value", *folder, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), (quotes % 2).alias("_odd"),
    )
    earlier = (Window.unboundedPreceding, -1)
    # One row per block of a file that a task reads.
    blocks = lines.groupBy("_file", "_block").agg(F.sum("_odd").alias("_n"))
    in_file = Window.partitionBy("_file").orderBy("_block").rowsBetween(*earlier)
    blocks = blocks.select("_file", "_block", F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_carried"))
    in_block = Window.partitionBy("_file", "_block").orderBy("_at")
    lines = lines.join(F.broadcast(blocks), ["_file", "_block"]).withColumns({
        "_before": F.col("_carried") + F.coalesce(F.sum("_odd").over(in_block.rowsBetween(*earlier)), F.lit(0)),
        "_line": F.row_number().over(in_block),
    }).where("_block > 0 OR _line > 1")  # without the header
    broken = (F.col("_before") % 2 == 1) | (F.col("_odd") == 1)
    place = ["_file", "_block", "_at"]
    joined = lines.where(broken).groupBy("_file", *folder, F.floor(F.col("_before") / 2)).agg(
        F.array_sort(F.collect_list(F.struct("_block", "_at", "value"))).alias("_l")
    ).select("_file", F.col("_l")[0]["_block"].alias("_block"), F.col("_l")[0]["_at"].alias("_at"), F.array_join("_l.value", "\n").alias("value"), *folder)
    records = lines.where(~broken & (F.col("value") != "")).select(*place, "value", *folder).unionByName(joined)
    parsed = F.from_csv("value", ", ".join(f"`{c}` string" for c in columns), CSV_READ_OPTIONS | {"header": "false", "lineSep": "\n"})
    rows = records.orderBy(*place).select(parsed.alias("_r"), *folder)
    return rows.select(*[F.coalesce(F.col(f"_r.{c}"), F.lit("")).alias(c) for c in columns], *[F.coalesce(c, F.lit("")).alias(c) for c in folder])


def read_csv_parts(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read ordered part files back as text, with each row's file number and position in the whole export."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path).select(
        F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_at"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns],
    )
    # One row per file; files are read whole, so their rows stand together.
    files = rows.groupBy("_file").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    by_name = Window.orderBy("_file")
    before = F.sum("_rows").over(by_name.rowsBetween(Window.unboundedPreceding, -1))
    files = files.select(
        "_file", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"), F.row_number().over(by_name).alias("part")
    )
    return rows.join(F.broadcast(files), "_file").select("part", (F.col("_at") + F.col("_shift")).alias("position"), *columns)


def api_json(df: DataFrame) -> Column:
    """The row as the API encodes it: every key present, NULL as null, decimals and dates as text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DecimalType):
            c = c.cast("string")
        elif isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        cols.append(c.alias(f.name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write one JSON object per line (column ``json``), one file per task."""
    df.select(F.col("json").alias("value")).write.mode("errorifexists").text(path)
    return path
