"""Importing CSV exports: readable records as a typed table, the others in quarantine with their full text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.sources.publish import CSV_READING, replace_table

#: Column that holds the original text of a record that can't be read with the declared types.
RECORD = "unreadable_record"
# Stands behind the last field of a record, to see how many fields it has. No text can be all of it.
_END = "\u0001end\u0001"


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All records of CSV files with a header line each, with the declared types and ``RECORD``.

    An empty field is null. A field that its type can't hold, or a record with too few or too many
    fields, sets ``RECORD`` to the whole record; it is null for readable ones.
    """
    return (
        spark.read.schema(T.StructType([*schema.fields, T.StructField(RECORD, T.StringType())]))
        .options(**CSV_READING, mode="PERMISSIVE", columnNameOfCorruptRecord=RECORD)
        .csv(path)
    )


def _fault(schema: T.StructType) -> Column:
    """(bad_column, bad_text) of an unreadable record: the first field missing or unlike its type; both null for one with too many fields."""
    texts = ", ".join(f"`{name}` string" for name in [*schema.names, _END])
    fields = F.from_csv(F.concat(RECORD, F.lit(f",{_END}")), texts, CSV_READING)

    def result(name: str | None, text: Column) -> Column:
        return F.struct(F.lit(name).cast("string").alias("bad_column"), text.cast("string").alias("bad_text"))

    def check(later: Column, name: str) -> Column:
        text = fields[name]
        return F.when(text == _END, result(name, F.lit(None))).when(text.isNotNull() & F.col(name).isNull(), result(name, text)).otherwise(later)

    return reduce(check, reversed(schema.names), result(None, F.lit(None)))


def import_csv(spark: SparkSession, source: str, schema: T.StructType, target: str) -> tuple[DataFrame, DataFrame]:
    """Publish the CSV files at ``source`` under ``target``: (loaded rows, quarantine).

    The files are read once into one table with a partition for each of the two. The quarantine has the fields that could be
    read, ``RECORD``, bad_column and bad_text. The job fails if the two don't add up to the records read.
    """
    records = Observation()
    rows = read_records(spark, source, schema).observe(records, F.count(F.lit(1)).alias("count"))
    rows = rows.withColumn("fault", F.when(F.col(RECORD).isNotNull(), _fault(schema)))
    stored = replace_table(rows.select(*schema.names, RECORD, "fault.*", F.col(RECORD).isNotNull().alias("quarantined")),
                           target, partition_by=["quarantined"])
    loaded, quarantine = stored.where("not quarantined").select(*schema.names), stored.where("quarantined").drop("quarantined")
    if (kept := loaded.count() + quarantine.count()) != records.get["count"]:
        raise RuntimeError(f"{records.get['count']} records were read from {source}, but {kept} were stored")
    return loaded, quarantine
