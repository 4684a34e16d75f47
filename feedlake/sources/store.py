"""Stored tables on shared storage: append by name, versioned updates, CSV export and scans.

A stored table is a folder of Parquet files. Each ingest run appends its rows as one new
``run=<id>`` sub-folder, so a run's output can be read back on its own and a rerun never rewrites
earlier data. Writes go through Spark's committer, which publishes a run's files only when the
whole job succeeds.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Text a CSV dump may hold for a missing value (the defaults of the common CSV readers), read as NULL.
NA_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
             "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
# The UTF-8 byte-order mark character.
BOM = "\ufeff"


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def read_stored(spark: SparkSession, store: str, table: str, schema: StructType | str) -> DataFrame:
    """All rows appended to ``{store}/{table}`` so far, or an empty table with ``schema``."""
    try:
        df = spark.read.parquet(f"{store}/{table}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    names = schema.fieldNames() if isinstance(schema, StructType) else spark.createDataFrame(
        [], schema).columns
    return df.select(*names)


def append_run(df: DataFrame, store: str, table: str, run_id: str) -> DataFrame:
    """Append ``df`` to a stored table as one run and return the rows written, read back."""
    path = f"{store}/{table}/run={run_id}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_by_name(batch: DataFrame, target_path: str) -> DataFrame:
    """Append ``batch`` to the Parquet table at ``target_path`` matching columns by name.

    Columns the batch lacks are written as NULL; its column order does not matter.
    """
    spark = batch.sparkSession
    target_schema = spark.read.parquet(target_path).schema
    cols = [F.col(f.name).cast(f.dataType) if f.name in batch.columns
            else F.lit(None).cast(f.dataType).alias(f.name) for f in target_schema.fields]
    batch.select(*cols).write.mode("append").parquet(target_path)
    return spark.read.schema(target_schema).parquet(target_path)


def write_version(df: DataFrame, table_path: str) -> tuple[str, DataFrame]:
    """Write ``df`` as a new version folder of a table; return the version path and its rows."""
    version = f"{table_path}/version={new_run_id()}"
    df.write.mode("errorifexists").parquet(version)
    return version, df.sparkSession.read.schema(df.schema).parquet(version)


def update_where(df: DataFrame, predicate, assignments: dict) -> DataFrame:
    """Rows of ``df`` with ``assignments`` applied where ``predicate`` holds, plus ``changed``.

    Parquet has no in-place UPDATE, so the caller writes the result as a new version.
    """
    hit = F.coalesce(predicate, F.lit(False))
    out = df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})
    return out.withColumn("changed", hit)


def export_csv(df: DataFrame, path: str, columns: list[str], sep: str = "\t") -> None:
    """Write chosen columns as UTF-8 text with a header whose first bytes are a byte-order mark.

    The mark is written as the first character of the first header name, so every part file
    (each has its own header) starts with it. Quoting follows RFC 4180 ('"' doubled).
    """
    out = df.select(*columns)
    out = out.withColumnRenamed(columns[0], BOM + columns[0])
    (out.write.mode("errorifexists")
     .option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def read_export(spark: SparkSession, path: str, columns: list[str], sep: str = "\t") -> DataFrame:
    """Read an exported folder back as text columns (the byte-order mark is dropped)."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("sep", sep)
            .option("quote", '"').option("escape", '"').option("multiLine", True).csv(path))


def legacy_csv_scan(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Read CSV dumps with a header, every column as text, missing-value tokens as NULL.

    ``source_file`` is the path of the file each row came from.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = (spark.read.schema(schema).option("header", True).option("sep", sep)
          .option("quote", '"').option("escape", '"').option("multiLine", True)
          .option("lineSep", "\n").option("recursiveFileLookup", True).option("encoding", "UTF-8").csv(path))
    nulled = {c: F.when(~F.col(c).isin(NA_TOKENS) & (F.col(c) != ""), F.col(c)) for c in columns}
    return df.withColumns(nulled).withColumn("source_file", local_path(F.col("_metadata.file_path")))


def scan_dumps(spark: SparkSession, folder: str, sep: str) -> DataFrame:
    """Every CSV dump below ``folder``, at any depth, read by :func:`legacy_csv_scan`.

    Columns are those of the header. ``source_file`` is the dump's path below the folder; a dump may
    also be a folder named like a file, holding its parts.
    """
    columns = (spark.read.option("header", True).option("sep", sep).option("recursiveFileLookup", True)
               .csv(folder).columns)
    path = F.url_decode(F.replace("source_file", F.lit("+"), F.lit("%2B")))
    below = F.substring_index(path, folder.split(":")[-1].rstrip("/"), -1)
    dump = F.regexp_replace(below, r"(\.csv)/[^/]+$", "$1")
    return legacy_csv_scan(spark, folder, columns, sep).withColumn("source_file", dump)


def local_path(c):
    """A file URI as a plain path ('file:///a/b' -> '/a/b')."""
    return F.regexp_replace(c, r"^file:(//)?", "")


def dump_manifest(spark: SparkSession, paths: list[str], sep: str = ",",
                  expected: list[str] | None = None) -> DataFrame:
    """Per dump file: records counting the header line, and its size in bytes.

    ``paths`` may name files or folders. Rows are counted by the CSV reader, so quoted line
    breaks stay inside one record. A zero-byte file produces no rows in a scan; pass the file
    paths as ``expected`` to have such files reported with zero records.
    """
    df = (spark.read.option("header", False).option("sep", sep).option("quote", '"')
          .option("escape", '"').option("multiLine", True).csv(paths))
    counted = (df.select(local_path(F.col("_metadata.file_path")).alias("path"),
                         F.col("_metadata.file_size").alias("size_bytes"))
               .groupBy("path", "size_bytes").agg(F.count("*").alias("records")))
    if not expected:
        return counted.select("path", "records", "size_bytes")
    listed = spark.createDataFrame([(p,) for p in expected], "path string").select(
        local_path(F.col("path")).alias("path"))
    return listed.join(counted, "path", "left").select(
        "path", F.coalesce("records", F.lit(0).cast("bigint")).alias("records"),
        F.coalesce("size_bytes", F.lit(0).cast("bigint")).alias("size_bytes"))


# DuckDB SQL stating what the update and export jobs return for the ranking table; ${uid} and
# ${new_date} are the update's parameters.
TABLE_UPDATE_SQL = """
SELECT CASE WHEN uid = ${uid} THEN '${new_date}' ELSE "date" END AS "date", period_type, field_id,
       field_name, uid, screen_name, score, curr_rank, last_rank, rank_up_down,
       coalesce(uid = ${uid}, false) AS changed
FROM board_history
"""

CSV_EXPORT_SQL = """
SELECT "date", period_type, CAST(field_id AS VARCHAR) AS field_id, field_name, CAST(uid AS VARCHAR) AS uid,
       screen_name, CAST(score AS VARCHAR) AS score, CAST(curr_rank AS VARCHAR) AS curr_rank
FROM board_history
"""
