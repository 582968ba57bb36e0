"""Name searches over groups of characters, deep pages, and joined files equal their plain forms."""

from __future__ import annotations

import glob
import random

import pytest

from table_checks import rows_of_spark, sf_dir
from facility_analytics import schemas
from facility_analytics.operators import lookups
from facility_analytics.plans import dashboard, jobs, pages
from facility_analytics.plans.loads import LoadRunner
from facility_analytics.sources import sinks
from facility_analytics.sources.store import TableStore, new_store_root
from test_layout import rows_read


@pytest.fixture(scope="module")
def joined(spark):
    return jobs.measures_joined(spark, sf_dir("odd")).checkpoint()


def test_search_by_groups(spark):
    rng = random.Random(6)
    names = ["".join(rng.choices("abAB é%İΣ", k=rng.randint(0, 9))) for _ in range(300)] + [None, "St. Mary's", "ST. MARY\\S"]
    fields = schemas.HOSPITALS.names
    rows = [tuple({"facility_id": f"{i:06d}", "facility_name": n}.get(f) for f in fields) for i, n in enumerate(names)]
    runner = LoadRunner(spark, TableStore(spark, new_store_root(spark, "names")), buckets=2)
    runner.hospital_table.replace(1, spark.createDataFrame(rows, schemas.HOSPITALS))
    runner.publish_name_groups(1)
    table = runner.hospitals().checkpoint()
    patterns = ["%", "", "ab", "%ab%", "%mary_s", "%zzz%", "st.%"]
    patterns += ["%" + "".join(rng.choices("abA é_%İΣ", k=rng.randint(3, 5))) + "%" for _ in range(25)]
    for pattern in patterns:
        plain = lookups.search_hospitals(table, pattern, 10, 1).collect()
        assert runner.search_hospitals(pattern, 10, 1).collect() == plain, pattern


def test_search_reads_few_names(spark):
    rows = spark.range(20_000).selectExpr("lpad(id, 6, '0') facility_id", "concat('Hospital ', hex(id * 7919)) facility_name")
    for c in set(lookups.SEARCH_COLS) - {"facility_id", "facility_name"}:
        rows = rows.selectExpr("*", f"cast(null as {schemas.HOSPITALS[c].dataType.simpleString()}) {c}")
    path = new_store_root(spark, "groups")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("parquet.page.row.count.limit", "100")
    lookups.name_groups(rows).repartitionByRange("name_group").sortWithinPartitions("name_group").write.parquet(path)
    conf.unset("parquet.page.row.count.limit")
    found = lookups.search_by_groups(spark.read.parquet(path), rows, "%hospital%12ab%")
    assert 0 < len(found.collect()) and rows_read(found) < 2_000


@pytest.mark.parametrize("state", [None, "CA", "TX", "VI"])
def test_deep_pages(spark, joined, state):
    store = TableStore(spark, new_store_root(spark, "pages"))
    pages.publish_export_pages(store, 1, joined)
    total = joined.count()
    for offset, limit in ((0, 7), (3, 2000), (total // 2, 5), (total - 2, 50), (total + 9, 5), ("x", "y")):
        page, plain = pages.export_page(store, state, limit, offset), lookups.export_measures_page(joined, state, limit, offset)
        assert page.rows.collect() == plain.rows.collect() and page.total.collect() == plain.total.collect()
    with pytest.raises(lookups.InvalidArgument):
        pages.export_page(store, "ZZ")


def test_a_deep_page_reads_its_own_rows(spark):
    made = {"facility_name": "concat('Hospital ', lpad(id, 6, '0'))", "facility_id": "lpad(id, 6, '0')", "state": "if(id % 3 > 0, 'CA', 'TX')"}
    rows = spark.range(40_000).selectExpr(*(f"cast({made.get(f.name, 'null')} as {f.dataType.simpleString()}) {f.name}" for f in pages.PAGES if f.name != "place"))
    store = TableStore(spark, new_store_root(spark, "pages"))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("parquet.page.row.count.limit", "100")
    pages.publish_export_pages(store, 1, rows)
    conf.unset("parquet.page.row.count.limit")
    # Without adaptive execution the plan shows its scan below the sort.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    for state, offset in ((None, 30_000), ("TX", 10_000)):
        page = pages.export_page(store, state, 50, offset).rows
        assert page.first()["facility_id"] == "030000" and rows_read(page) <= 1_000
    spark.conf.unset("spark.sql.adaptive.enabled")


def text_of(folder):
    [name] = glob.glob(f"{folder.removeprefix('file:')}/part-*")
    return open(name, "rb").read()


def test_joined_file_equals_one_task(spark, joined):
    rows = lookups.export_rows(joined)
    one, many = (new_store_root(spark, "csv") for _ in range(2))
    sinks.write_csv(rows, one, single_file=True)
    sinks.write_joined_csv(rows.repartition(5).orderBy(*lookups.export_order()), many)
    assert text_of(one) == text_of(many)
    with pytest.raises(FileExistsError):
        sinks.write_joined_csv(rows, many)
    empty = new_store_root(spark, "csv")
    sinks.write_joined_csv(rows.limit(0), empty)
    assert text_of(empty).decode() == ",".join(lookups.EXPORT_COLS) + "\n"


def test_state_files_are_in_export_order(spark, joined):
    path = new_store_root(spark, "states")
    assert dashboard.export_measures_by_state(spark, joined, path).count() == joined.count()
    for state in [r.state for r in joined.select("state").distinct().collect()]:
        file = f"{path}/file_state={state or '__HIVE_DEFAULT_PARTITION__'}"
        want = sinks.as_text(lookups.export_rows(joined.where(joined.state.eqNullSafe(state)))).na.fill("")
        assert rows_of_spark(sinks.read_csv_text(spark, file, lookups.EXPORT_COLS)) == rows_of_spark(want)
