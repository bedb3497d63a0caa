"""Reading the input tables with their declared schemas.

A file whose columns or types differ from the declared schema fails the job instead of being
silently coerced (Parquet readers widen some types on their own). The check reads only Parquet
footers, those of all files in one Spark job. It finds a wrong type or an unexpected column in any
file. The data is then scanned with the declared schema, so column pruning still reaches the scan. A column
that only some files lack gets a mark instead of null there, on which the scan fails, also that of a
stream whose files arrive later.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from .. import schemas
from ..session import ensure_workers_can_import


# Bytes of files that a stream takes up in one micro-batch. Each micro-batch has a fixed cost, so many small
# files are read together; one larger file is a micro-batch of its own.
BATCH_BYTES = 256 << 20


class SchemaMismatch(ValueError):
    """An input file does not have the declared columns and types."""


# What a scan reads where a file lacks a column of this type: SQL of a value that no capture holds.
ABSENT = {"string": "'\\u0000 absent column'", "int": "-2147483647", "bigint": "-9223372036854775807L",
          "timestamp": "timestamp'0001-01-01 00:00:01.234567Z'", "array<string>": "array('\\u0000 absent column')"}


def _marked(declared: StructType) -> StructType:
    """The schema with a value for files without a column (Spark's default for columns added later)."""
    return StructType([StructField(f.name, f.dataType, True, {
        "EXISTS_DEFAULT": ABSENT[f.dataType.simpleString()],
        "CURRENT_DEFAULT": ABSENT[f.dataType.simpleString()]}) for f in declared])


def _all_present(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, read with a marked schema, failing at the first row of a file that lacks a column."""
    def present(field: StructField) -> F.Column:
        absent = F.expr(ABSENT[field.dataType.simpleString()]).cast(field.dataType)
        failure = F.raise_error(F.lit(f"{path}: a file lacks the column {field.name}"))
        return F.when(F.col(field.name).eqNullSafe(absent), failure).otherwise(F.col(field.name))
    return rows.select(*[present(f).alias(f.name, metadata={}) for f in rows.schema])


def _shape(schema: StructType) -> dict[str, str]:
    """Column name -> type, ignoring nullability."""
    return {f.name: f.dataType.simpleString() for f in schema}


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    have, want = _shape(found), _shape(declared)
    if have != want:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        wrong = sorted(k for k in set(want) & set(have) if want[k] != have[k])
        raise SchemaMismatch(
            f"{what}: columns differ from the declared schema "
            f"(missing {missing}, unexpected {extra}, "
            f"wrong type {[(k, have[k], want[k]) for k in wrong]})")


def read_table(spark: SparkSession, path: str, declared: StructType,
               where: F.Column | None = None) -> DataFrame:
    """Batch read of Parquet at ``path`` with a declared schema, failing on any mismatch. ``where`` is a
    condition for the scan itself, which then skips what cannot meet it."""
    ensure_workers_can_import(spark)
    try:
        found = spark.read.option("mergeSchema", True).parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{path}: files differ in their column types") from error
    check_schema(found, declared, path)
    rows = spark.read.schema(_marked(declared)).parquet(path)
    return _all_present(rows if where is None else rows.where(where), path)


def stream_table(spark: SparkSession, path: str, declared: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, or a single Parquet file, with a declared schema;
    files already present are checked against it first. A micro-batch takes up to ``BATCH_BYTES`` of
    files, or so many files if their number is given."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(_marked(declared))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if fs.exists(p):
        read_table(spark, path, declared)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return _all_present(reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString()), path)
    return _all_present(reader.parquet(path), path)


def read_snapshots(spark: SparkSession, path: str, where: F.Column | None = None) -> DataFrame:
    """Captured result pages, all or those that meet a condition. Repeated captures (same page_id) are exact copies; the page jobs
    tolerate them instead of shuffling whole pages to drop them here."""
    return read_table(spark, path, schemas.SNAPSHOTS, where)


def scan_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Captured pages with the declared schema, one row per capture (copies collapsed)."""
    return read_snapshots(spark, path).dropDuplicates(["page_id"])


def read_raw_cards(spark: SparkSession, path: str) -> DataFrame:
    """Card fields extracted upstream, one row per distinct (capture_id, card_pos)."""
    return read_table(spark, path, schemas.RAW_CARDS).dropDuplicates(["capture_id", "card_pos"])


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PAGES)


def read_boards(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.BOARDS)


def read_posting_store(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.POSTING_STORE)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
