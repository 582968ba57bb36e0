"""Tables in hash buckets of a key: an upsert rewrites only the buckets that its batch touches.

Each version writes its touched buckets to a new folder and then publishes a small table that names the folder of
every bucket. So readers see all of an upsert or nothing, and earlier versions stay readable. The cost of an
upsert follows the batch: one facility's rows rewrite one bucket, however large the table is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from facility_analytics.sources.store import TableStore

#: Buckets of a new table. Best so many that one holds about a gigabyte.
BUCKETS = 16

PLACES = StructType([
    StructField("bucket", IntegerType()),
    StructField("path", StringType()),
    StructField("last_id", LongType()),
])


class BucketedTable:
    """A table of a :class:`TableStore` in hash buckets of ``key``.

    All buckets are sorted by ``sort_by``, so lookups by its first columns skip most pages of a file.
    Tables with the same key and number of buckets keep a key in the same bucket. With ``span`` the key is a time,
    and each bucket holds so many seconds. Files without a value of a ``find_by`` column are skipped by Bloom filters.
    """

    def __init__(self, store: TableStore, name: str, schema: StructType, key: str, sort_by: list[str], buckets: int = BUCKETS,
                 span: int | None = None, find_by: list[str] | None = None):
        self.store, self.name, self.schema, self.key, self.sort_by, self.buckets = store, name, schema, key, sort_by, buckets
        self.span, self.find_by = span, find_by or []

    def bucket(self) -> Column:
        if self.span:
            return F.floor(F.unix_seconds(self.key) / self.span).cast("int")
        return F.pmod(F.hash(self.key), F.lit(self.buckets)).cast("int")

    def touched_by(self, rows: DataFrame) -> list[int]:
        """The buckets of some rows, at most as many as the table has."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def _places(self, before: int | None) -> list:
        return self.store.read(f"{self.name}/buckets", PLACES, before).collect()

    def last_id(self, before: int | None = None) -> int:
        """The largest id given to the table's rows so far."""
        return max((p.last_id for p in self._places(before)), default=0)

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The newest version (older than ``before``), or only some of its buckets."""
        paths = [p.path for p in self._places(before) if buckets is None or p.bucket in buckets]
        if not paths:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(*paths)

    def lookup(self, value: str) -> DataFrame:
        """The rows of one key, read from its bucket only."""
        one = self.store.spark.range(1).select(F.lit(value).alias(self.key))
        return self.read(self.touched_by(one)).where(F.col(self.key) == value)

    def replace(self, version: int, rows: DataFrame, touched: list[int] | None = None, last_id: int = 0,
                before: int | None = None) -> None:
        """Publish a version in which ``rows`` replace all rows of the touched buckets (by default, of the table).

        The other buckets stay as they are in the newest version (older than ``before``).
        """
        kept = {} if touched is None else {p.bucket: p.path for p in self._places(before) if p.bucket not in touched}
        rows = rows.select(*self.schema.fieldNames()).withColumn("bucket", self.bucket())
        # By range, so that several tasks share a large bucket.
        rows = rows.repartitionByRange("bucket", *self.sort_by).sortWithinPartitions("bucket", *self.sort_by)
        path = self.store.new_path(self.name, version)
        rows.write.options(**{f"parquet.bloom.filter.enabled#{c}": "true" for c in self.find_by}).partitionBy("bucket").parquet(path)
        written = self.store.spark.read.schema("bucket int").parquet(path).distinct().collect()
        places = kept | {w.bucket: f"{path}/bucket={w.bucket}" for w in written}
        table = [(b, place, last_id) for b, place in sorted(places.items())]
        self.store.write(f"{self.name}/buckets", version, self.store.spark.createDataFrame(table, PLACES).coalesce(1))

    def published_at(self, version: int) -> datetime | None:
        """When the version was last published, or None."""
        return self.store.published_at(f"{self.name}/buckets", version)
