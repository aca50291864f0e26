"""A stored table follows full exports; each export is compared with what is stored."""

from caisse.plans.changes import follow_export
from caisse.sources.sinks import Warehouse

SCHEMA = "id long, store long, price double, name string"


def rows(df):
    return sorted(df.collect(), key=str)


def test_stored_table_follows_two_exports(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    first = [(1, 1, 5.0, "a"), (2, 1, None, "b"), (3, 1, 7.0, None), (3, 2, 7.0, "d")]
    second = [(1, 1, 5.0, "a"), (2, 1, 6.0, "B"), (3, 1, 7.0, None), (4, 1, None, None)]
    wh.replace(spark.createDataFrame(first, SCHEMA), "silver", "bills")
    export = spark.createDataFrame(second, SCHEMA)
    changes = follow_export(wh, "silver", "bills", export, ["id", "store"])
    assert [tuple(r) for r in rows(changes)] == [
        (2, 1, "changed", ["price", "name"]), (3, 2, "removed", []), (4, 1, "added", [])]
    assert rows(wh.read("silver", "bills")) == rows(export)
    assert follow_export(wh, "silver", "bills", export, ["id", "store"]).count() == 0
