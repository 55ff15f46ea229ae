"""Publishing job outputs: versioned tables that switch in one step, merge-by-version upserts and CSV export.

A published table is a folder. Every write puts its files into a new sub-folder of ``data`` and then adds a
manifest, a small file that names the folders of the new version. Readers take the manifest with the
highest number, so they see a version only once it is complete, a stop in mid-write leaves the
last one in place, and a query that still reads an older version isn't disturbed. Older
versions stay readable by number until the storage's own retention removes them.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from tallyframe.sources.latest import latest_per_key
from tallyframe.sources.tables import output_root


def job_path(spark: SparkSession, *parts: str) -> str:
    """A table location under the session's output root."""
    return posixpath.join(output_root(spark), *parts)


def source_tag(root: str) -> str:
    """A short stable name for an input folder, so jobs fed from different folders keep separate outputs."""
    return "src_" + hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's ``spark.checkpoint.dir``; only when none is configured, one under the output root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or job_path(spark, "_checkpoints"))


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as it names it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder but hidden ones; none if it doesn't exist."""
    files, target = _file_system(spark, folder)
    found = [x.getPath().getName() for x in files.listStatus(target)] if files.exists(target) else []
    return sorted(x for x in found if x[0] not in "._")


def versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of a published table's versions, oldest first; none if it was never published."""
    return [int(x) for x in _names(spark, f"{path}/manifests")]


def _manifest(spark: SparkSession, path: str, version: int) -> dict:
    files, target = _file_system(spark, f"{path}/manifests/{version:012d}")
    stream = files.open(target)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch(spark: SparkSession, path: str, version: int, schema: T.StructType, parts: dict[str, str]) -> None:
    """Make ``parts`` (folder below ``data`` by part) the table's current version."""
    files, target = _file_system(spark, f"{path}/manifests/{version:012d}")
    draft = _file_system(spark, f"{path}/manifests/_{uuid.uuid4().hex}")[1]
    stream = files.create(draft, False)
    stream.write(json.dumps({"schema": schema.jsonValue(), "parts": parts}).encode())
    stream.close()
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"Another job published version {version} of {path} meanwhile; run this one again")


def read_published(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """A published table as of its newest version, or of an older one; None if it was never published."""
    known = versions(spark, path)
    if not known:
        return None
    manifest = _manifest(spark, path, known[-1] if version is None else version)
    schema, folders = T.StructType.fromJson(manifest["schema"]), [f"{path}/data/{x}" for x in manifest["parts"].values()]
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if "" not in manifest["parts"]:  # single partitions of several writes
        reader = reader.option("basePath", f"{path}/data")
    return reader.parquet(*folders).select(*schema.names)


def _write_part(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    folder = f"load={uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/data/{folder}")
    return folder


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as the next version of the table at ``path`` and return a reader of that version.

    Reading the files back cuts the lineage for later steps.
    """
    spark = df.sparkSession
    version = max(versions(spark, path), default=0) + 1
    _switch(spark, path, version, df.schema, {"": _write_part(df, path, partition_by)})
    return read_published(spark, path, version)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Publish a version in which the rows of ``df`` replace the partitions of their values of ``column``.

    Other partitions stay as they are and are not copied; each row is written once. The table must have been written by this
    function only. Meant for columns with a bounded number of values, since the manifest lists all partitions.
    """
    spark = df.sparkSession
    known = versions(spark, path)
    parts = _manifest(spark, path, known[-1])["parts"] if known else {}
    folder = _write_part(df, path, [column])
    parts |= {name: f"{folder}/{name}" for name in _names(spark, f"{path}/data/{folder}")}
    _switch(spark, path, max(known, default=0) + 1, df.schema, parts)


def upsert_latest(
    incoming: DataFrame, path: str, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Merge ``incoming`` versions into the table at ``path``, keeping the latest version per key.

    The merge is commutative and idempotent: merging the same versions again, or in another
    order, changes nothing, and an older version never replaces a newer stored one.
    """
    existing = read_published(incoming.sparkSession, path)
    merged = incoming if existing is None else existing.select(*incoming.columns).unionByName(incoming)
    return replace_table(latest_per_key(merged, keys, order), path)


#: Rows of one CSV file. A file with line breaks inside fields is read by a single task.
CSV_ROWS = 1_000_000
CSV_OPTIONS = {
    "header": "true", "escape": '"', "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

#: For reading: only an unquoted empty field is null, since the null marker never appears in the files.
CSV_READING = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with one header line each and no index column; nulls as empty fields.

    Quotes are doubled inside quoted fields (RFC 4180), so spreadsheets and SQL loaders
    read text with commas, quotes or line breaks back unchanged.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files written by ``write_csv`` with a declared schema; a quoted empty field is an empty string.

    Stops at a record that the schema can't hold; ``csv_import`` puts such records in quarantine instead.
    """
    return spark.read.schema(schema).options(**CSV_READING, mode="FAILFAST").csv(path)
