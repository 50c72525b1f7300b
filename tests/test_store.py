"""The table store: all-or-nothing commits, replace and append, progress marks."""

import pytest
from pyspark.sql import functions as F

from canteiro.plans.store import APPEND, MARK, PART, REPLACE, TableStore, Write
from conftest import values


def test_commit_publishes_all_tables_or_none(spark, scratch):
    store = TableStore(spark, scratch)
    a = spark.createDataFrame([(1,)], "x int")
    store.commit("job", [Write("ns", "a", a), Write("ns", "b", a)])
    # The second table fails while it is written (a division by zero under ANSI mode).
    broken = spark.range(3).select((F.lit(1) / (F.col("id") - F.col("id"))).cast("int").alias("x"))
    with pytest.raises(Exception):
        store.commit("job", [Write("ns", "a", spark.createDataFrame([(2,)], "x int")), Write("ns", "b", broken)])
    fresh = TableStore(spark, scratch)
    assert values(fresh.read("ns", "a")) == [(1,)] and values(fresh.read("ns", "b")) == [(1,)]
    assert fresh.next_seq() == 2


def test_replace_append_and_marks(spark, scratch):
    store = TableStore(spark, scratch)
    store.commit("j", [Write("ns", "t", spark.createDataFrame([(1,)], "x int"))])
    store.commit("j", [Write("ns", "t", spark.createDataFrame([(2,)], "x int"), APPEND),
                       Write("", "step", None, MARK, note="one")])
    assert values(store.read("ns", "t")) == [(1,), (2,)]
    store.commit("j", [Write("ns", "t", spark.createDataFrame([(3,)], "x int"), REPLACE)])
    again = TableStore(spark, scratch)
    assert values(again.read("ns", "t")) == [(3,)]
    assert [r.note for r in again.marks("j").collect()] == ["one"]
    with pytest.raises(KeyError):
        again.read("ns", "missing")


def test_a_named_part_replaces_only_itself(spark, scratch):
    store = TableStore(spark, scratch)

    def rows(*numbers):
        return spark.createDataFrame([(n,) for n in numbers], "x int")

    store.commit("j", [Write("ns", "t", rows(1)), Write("ns", "t", rows(2), PART, "a"), Write("ns", "t", rows(3), PART, "b")])
    store.commit("j", [Write("ns", "t", rows(4, 5), PART, "a")])
    again = TableStore(spark, scratch)
    assert values(again.read("ns", "t")) == [(1,), (3,), (4,), (5,)]
    assert values(again.read("ns", "t", part="a")) == [(4,), (5,)]
    assert again.read("ns", "t", rows(1).schema, part="c").isEmpty()
    store.commit("j", [Write("ns", "t", rows(6))])
    assert values(store.read("ns", "t")) == [(6,)]
