"""Growth at constant exchange rates, from dated rates that the caller passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators import consolidation as C
from tallyframe.sources import gmv as S
from tallyframe.sources.publish import replace_table


def constant_currency_growth(gmv: DataFrame, rates: DataFrame, out: str, take_rate_pct: float = 12.0) -> DataFrame:
    """Publish yearly revenue growth as reported and at constant exchange rates under ``out``, and the currencies left out.

    ``gmv`` holds the entities' submissions, ``rates`` the rate of each month and currency (see
    ``operators.consolidation.dated_translation``).
    """
    translated = replace_table(C.dated_translation(S.reported_gmv(gmv), rates, take_rate_pct), f"{out}/translated")
    unrated = translated.filter("fx_rate is null").groupBy("currency").agg(
        F.count(F.lit(1)).alias("months"), F.sum("net_local").alias("net_local"))
    replace_table(unrated, f"{out}/left_out")
    return replace_table(C.constant_currency_growth(translated), f"{out}/growth")
