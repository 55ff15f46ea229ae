"""Monthly legal-entity GMV submissions and FX translation rates: cleaning and quarantine.

Currency codes arrive in other case or padded; they are trimmed and upper-cased. Months
are restated by later submissions: per (entity_id, month) the greatest ``reported_at``
wins. FX rates are kept as published (US dollars per unit, one row per scenario and
currency, no US dollar rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import norm_upper
from tallyframe.sources.latest import latest_per_key

GMV_KEY = ("entity_id", "month")
CURRENCY_CODE = r"^[A-Z]{3}\z"


def normalized(gmv: DataFrame) -> DataFrame:
    return gmv.withColumn("currency", norm_upper("currency"))


def latest_gmv(gmv: DataFrame) -> DataFrame:
    """Latest submission per (entity_id, month), currency normalised; null GMV kept."""
    return latest_per_key(normalized(gmv), GMV_KEY, [F.col("reported_at").desc()]).select(*gmv.columns)


def reported_gmv(gmv: DataFrame) -> DataFrame:
    """Latest submissions that carry a GMV value: the input of every consolidation."""
    return latest_gmv(gmv).filter(F.col("gmv").isNotNull())


def ingest(gmv: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submissions into the clean GMV table and a quarantine of malformed currency codes.

    Malformed rows are held back before versions are resolved, so a malformed restatement
    never hides a well-formed earlier submission.
    """
    rows = normalized(gmv)
    well_formed = F.coalesce(F.col("currency").rlike(CURRENCY_CODE), F.lit(False))
    clean = latest_per_key(rows.filter(well_formed), GMV_KEY, [F.col("reported_at").desc()]).select(*gmv.columns)
    rejected = rows.filter(~well_formed).select(*gmv.columns, F.lit("malformed_currency").alias("reason"))
    return clean, rejected


def scenarios_of(fx: DataFrame):
    """The sorted distinct scenario names of an FX table, as a scalar-subquery array column.

    The list is bounded by the scenario dimension; using it as a subquery lets each row
    fan out over scenarios by ``explode`` instead of a join against all combinations.
    """
    return fx.agg(F.array_sort(F.collect_set("scenario"))).scalar()
