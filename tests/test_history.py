"""Changes between loads of the register, and the history of the base table."""

from canteiro.plans.history import load_changes, refresh_after_each_load
from canteiro.plans.store import TableStore
from conftest import values
from test_archives import archive_rows, zip_bytes

# Made-up registers for the tests.
AREAS = ("areas.csv", b"obra_id;metragem\n1;5\n")


def register(*lines, header=b"obra_id;data_registro;uf"):
    return "obras.csv", b"\n".join([header, *lines, b""])


def test_history_of_loads(spark, scratch):
    archives = archive_rows(spark, [
        ("1.zip", zip_bytes([register(b"1;2021-01-01;SP", b"2;2021-01-01;SP", b"3;2021-01-01;", b";2021-01-01;SP")])),
        # Order and repeats do not count; work 2 moves, 3 goes and 4 comes.
        ("2.zip", zip_bytes([register(b"4;2019-01-01;SP", b"2;2021-01-01;RJ", b"1;2021-01-01;SP", b"1;2021-01-01;SP"), AREAS])),
        ("3.zip", b""),
        ("4.zip", zip_bytes([AREAS])),
        # Without its column, a value is missing; work 1 gets a second record.
        ("5.zip", zip_bytes([register(b"1;2021-01-01", b"1;SP", b"4;2019-01-01", header=b"obra_id;data_registro")])),
        ("6.zip", zip_bytes([register(b"1;SP", b"1;2021-01-01", b"4;2019-01-01", header=b"obra_id;data_registro")])),
    ])
    store = TableStore(spark, scratch)
    history = refresh_after_each_load(store, archives)
    # The first archive has no areas, and the third is empty.
    assert values(history) == [
        ("2.zip", 1, 3, None, None), ("4.zip", 2, 3, "2.zip", 3), ("5.zip", 3, 1, "4.zip", 3), ("6.zip", 4, 1, "5.zip", 1),
    ]
    assert values(load_changes(store)) == [
        ("2.zip", "2", "alterada"), ("2.zip", "3", "retirada"), ("2.zip", "4", "nova"),
        ("5.zip", "1", "alterada"), ("5.zip", "2", "retirada"), ("5.zip", "4", "alterada"),
    ]


def test_no_loads_give_no_changes(spark, scratch):
    assert load_changes(TableStore(spark, scratch)).isEmpty()
