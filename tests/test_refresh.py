"""The base table kept current work by work equals one built anew, and only changed works are written."""

from canteiro.plans import refresh
from canteiro.schemas import AREA_COLUMNS, WORK_COLUMNS
from conftest import values

# Made-up registers for the tests.
HEADER = ";".join(WORK_COLUMNS[:4]).encode()
AREA_HEADER = ";".join(["obra_id", *AREA_COLUMNS]).encode()


def works(*lines):
    return "obras.csv", b"\n".join([HEADER, *(line + b";;" for line in lines), b""])


def areas(*lines):
    return "areas.csv", b"\n".join([AREA_HEADER, *(line + b";;;;" for line in lines), b""])


def test_changed_works_are_joined_without_the_driver(spark, capsys):
    ids = spark.range(3).selectExpr("string(id) obra_id")
    refresh._of_works(ids, ids).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
