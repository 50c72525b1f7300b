"""Cutting CSV text into records, whatever chunks it arrives in and however many tasks read it."""

import csv
import io
import random

import pytest

from canteiro.plans.ingest import RAW, ArchiveRun, ingest_archives
from canteiro.plans.store import TableStore
from canteiro.sources import records
from canteiro.sources.csv import table_columns
from canteiro.sources.records import EndlessRecord, PieceWriter, RecordCutter
from test_archives import archive_rows, zip_bytes

# Invented values with delimiters, quotes and every kind of line end.
VALUES = ["", "a", "é; b", 'say "x"', "two\r\nlines", "lf\nlf", "ends in CR\r", "\r", '"', '""', " ", "7"]


def made_up_csv(rng, rows, line_end, columns=3):
    out = io.StringIO(newline="")
    writer = csv.writer(out, delimiter=";", lineterminator=line_end)
    table = [[f"c{i}" for i in range(columns)]] + [[rng.choice(VALUES) for _ in range(columns)] for _ in range(rows)]
    table = [row if any(row) else ["x"] * columns for row in table]
    writer.writerows(table)
    return out.getvalue(), table


@pytest.mark.parametrize("line_end", ["\r\n", "\n", "\r"])
def test_records_do_not_depend_on_the_chunks(line_end):
    rng = random.Random(2)
    for _ in range(60):
        text, table = made_up_csv(rng, rng.randrange(12), line_end)
        cutter, found, at = RecordCutter(), [], 0
        while at < len(text):
            size = rng.randrange(1, 20)
            found += cutter.records(text[at : at + size])
            at += size
        found += cutter.records("", final=True)
        assert [next(csv.reader(io.StringIO(r, newline=""), delimiter=";")) for r in found] == table


def test_blank_lines_and_loose_quotes():
    text = 'a;b\n\n5" pipe;1\n   \n"x"y;"2\n3"\n;\nlast;4'
    assert list(RecordCutter().records(text, final=True)) == ["a;b", '5" pipe;1', '"x"y;"2\n3"', ";", "last;4"]


def test_a_quote_that_never_closes_is_an_error(monkeypatch):
    monkeypatch.setattr(records, "LONGEST_RECORD", 100)
    with pytest.raises(EndlessRecord):
        list(RecordCutter().records('a;b\n"never closed;1\n' + "line\n" * 50))


def test_pieces_end_with_a_record():
    class Kept(io.BytesIO):
        def close(self):
            pass

    pieces = []

    def open_piece(number):
        assert number == len(pieces)
        pieces.append(Kept())
        return pieces[-1]

    writer = PieceWriter(open_piece, piece_bytes=10)
    for line in ("a;b\n", '1;"x\n', 'y"\n', "2;z\n", "3;w\n"):
        writer.write(line)
    writer.write("", final=True)
    writer.close()
    assert (writer.header, [p.getvalue().decode() for p in pieces]) == ("a;b", ['1;1;"x\ny"\n', "2;2;z\n3;3;w\n"])


def test_many_tasks_read_one_member_like_one(spark, scratch):
    text, table = made_up_csv(random.Random(6), 400, "\r\n")
    archives = archive_rows(spark, [("a.zip", zip_bytes([("obras.csv", text.encode())]))])
    expected = [(i, *(v or None for v in row)) for i, row in enumerate(table[1:], 1)]
    tasks = []
    for piece_bytes in (1_000, 10**9):
        run = ArchiveRun(TableStore(spark, f"{scratch}/{piece_bytes}"), archives, piece_bytes=piece_bytes)
        rows = run.rows("obras", table[0])
        tasks.append(len({r[0] for r in rows.selectExpr("spark_partition_id()").distinct().collect()}))
        assert sorted(tuple(r)[1:2] + tuple(r)[3:] for r in rows.collect()) == expected
        run.store.discard(run.landing)
    assert tasks[0] > tasks[1] == 1


def test_headers_may_hold_any_name(spark, scratch):
    assert table_columns(["a", "", "posicao"]) == ["a", "coluna_2", "posicao", "posicao_1"]
    odd = b"a.b;x`y;posicao;membro_arquivo;_number; z,(=);\n1;2;3;4;5;6;\n7;;9;;;;\n"
    archives = archive_rows(spark, [
        ("1.zip", zip_bytes([("obras.csv", odd)])), ("2.zip", zip_bytes([("areas.csv", b"obra_id;metragem\n1;5\n")])),
    ])
    store = TableStore(spark, scratch)
    assert [r["resultado"] for r in ingest_archives(store, archives)] == ["loaded", "loaded"]
    works = store.read(RAW, "obras")
    assert works.columns == ["a.b", "x`y", "posicao", "membro_arquivo", "_number", " z,(=)", "coluna_7", "posicao_1"]
    assert sorted(map(tuple, works.collect())) == [("1", "2", "3", "4", "5", "6", None, 1), ("7", None, "9", None, None, None, None, 2)]
