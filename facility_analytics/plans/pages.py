"""Pages of the measures export at any offset, read from copies that hold each row's place in the export.

A page of a plain query sorts all rows before it. Here the rows lie in export order with their place as a
column, so the files' statistics lead to the rows of a page however deep it is. A second copy, sorted by
state first, serves the pages of one state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from facility_analytics import schemas
from facility_analytics.operators import lookups
from facility_analytics.plans.dashboard import number_in_order
from facility_analytics.sources.store import TableStore

WHOLE, BY_STATE = "export_pages", "export_pages_by_state"
_FIELDS = {f.name: f for f in [*schemas.HOSPITALS.fields, *schemas.MEASURES.fields]}
PAGES = StructType([*(_FIELDS[c] for c in lookups.EXPORT_COLS), StructField("place", LongType())])


def publish_export_pages(store: TableStore, version: int, joined: DataFrame) -> None:
    """Save both copies of the joined measure rows; they become readable together."""
    rows = joined.select(*lookups.EXPORT_COLS)
    whole = number_in_order(rows, lookups.export_order()).withColumnRenamed("ord", "place")
    by_state = number_in_order(rows.where("state is not null"), ["state", *lookups.export_order()])
    # One row per state code.
    first = by_state.groupBy("state").agg(F.min("ord").alias("first"))
    by_state = by_state.join(F.broadcast(first), "state").withColumn("place", F.col("ord") - F.col("first") + 1)
    with store.published_together():
        store.write(WHOLE, version, whole.select(*PAGES.names))
        store.write(BY_STATE, version, by_state.select(*PAGES.names))


def export_page(store: TableStore, state=None, limit=1000, offset=0) -> lookups.Page:
    """The page that ``lookups.export_measures_page`` gives for the rows last published, with the same arguments."""
    limit = lookups.clamp_int(limit, 1000, 1, 2000)
    offset = lookups.clamp_int(offset, 0, 0, 10_000_000)
    rows = store.read(WHOLE if state is None else BY_STATE, PAGES)
    if state is not None:
        rows = rows.where(F.col("state") == lookups.check_state(state))
    page = rows.where(F.col("place").between(offset + 1, offset + limit)).orderBy("place").select(*lookups.EXPORT_COLS)
    return lookups.Page(page, rows.agg(F.count(F.lit(1)).alias("total")), limit, offset)
