"""Archive checks, member naming, decoding and the all-or-nothing raw load."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from canteiro.plans.ingest import RAW, current_tables, ingest_archives
from canteiro.plans.store import TableStore
from canteiro.sources import archives as arch
from canteiro.sources.members import encoding_of

ARCHIVE_SCHEMA = "caminho string, conteudo binary, tamanho bigint, recebido_em timestamp"

# Made-up register rows for the tests, with accents, quotes, delimiters and line breaks.
WORK_HEADER = ["obra_id", "data_registro", "ni_responsavel", "complemento"]
WORK_ROWS = [
    ["000000000001", "2021-01-02", "12.345.678/0001-90", "Sala 1; fundos"],
    ["000000000002", "2019/05/06", "", 'Bloco "B"\r\nandar 2'],
    ["000000000003", "", "12345678000190", "Conceição – “obra”"],
]
AREA_HEADER = ["obra_id", "categoria", "metragem"]
AREA_ROWS = [["000000000001", "Obra nova", "1.234,56"], ["000000000001", "Acréscimo", "10,5"]]


def csv_bytes(header, rows, sep=";", encoding="utf-8", bom=False):
    def field(v):
        if any(ch in v for ch in (sep, '"', "\r", "\n")):
            return '"' + v.replace('"', '""') + '"'
        return v

    text = "".join(sep.join(field(v) for v in line) + "\r\n" for line in [header] + rows)
    data = text.encode(encoding)
    return (b"\xef\xbb\xbf" + data) if bom else data


def zip_bytes(members, encrypted=()):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            info = zipfile.ZipInfo(name, date_time=(2024, 1, 1, 0, 0, 0))
            info.compress_type = zipfile.ZIP_DEFLATED
            z.writestr(info, b"" if name.endswith("/") else data)
    data = bytearray(buf.getvalue())
    if encrypted:
        # zipfile cannot encrypt, so the test sets the "encrypted" flag bit of
        # every central directory entry by hand.
        at = data.find(b"PK\x01\x02")
        while at >= 0:
            data[at + 8] |= 0x1
            at = data.find(b"PK\x01\x02", at + 4)
    return bytes(data)


def archive_rows(spark, archives):
    rows = []
    for i, (path, data, *announced) in enumerate(archives):
        size = announced[0] if announced else len(data)
        rows.append((path, bytearray(data), size, dt.datetime(2024, 1, 1) + dt.timedelta(days=i)))
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


@pytest.mark.parametrize(
    "member, table",
    [
        ("dados/obras.csv", "obras"), ("AREAS.CSV", "areas"), ("dados\\Áreas.csv", "areas"),
        ("x/Cadastro de Obras-2024.csv", "cadastro_de_obras_2024"), ("2024 obras.csv", "cno_2024_obras"),
        ("___.csv", None), ("çã.csv", "ca"),
    ],
)
def test_member_table(spark, member, table):
    named = spark.createDataFrame([(member,)], "m string").select(arch.member_table(F.col("m")))
    assert named.first()[0] == table


def test_encoding_rules():
    assert encoding_of(b"\xff\xfea\x00", False, True) == "utf-16"
    assert encoding_of(b"abc", True, False) == "utf-8"
    assert encoding_of(b"abc", False, False) == "latin-1"
    assert encoding_of(b"abc", False, True) == "cp1252"


def test_violations_name_first_broken_rule(spark):
    good = zip_bytes([("d/", b""), ("d/obras.csv", b"a\r\n1\r\n"), ("leia.txt", b"x")])
    archives = archive_rows(spark, [
        ("good.zip", good),
        ("empty.zip", b""),
        ("short.zip", good, len(good) + 10),
        ("page.zip", b"<html>not found</html>"),
        ("nocsv.zip", zip_bytes([("leia.txt", b"x")])),
        ("secret.zip", zip_bytes([("obras.csv", b"a\r\n1\r\n")], encrypted={"obras.csv"})),
        ("twice.zip", zip_bytes([("a/obras.csv", b"a\r\n"), ("b/OBRAS.csv", b"a\r\n")])),
        ("noname.zip", zip_bytes([("___.csv", b"a\r\n")])),
    ])
    listing = arch.list_members(archives)
    got = {r.caminho: r.motivo for r in arch.violations(archives, listing).collect()}
    assert got == {
        "good.zip": None, "empty.zip": "vazio", "short.zip": "truncado", "page.zip": "nao_zip",
        "nocsv.zip": "sem_csv", "secret.zip": "cifrado", "twice.zip": "tabela_repetida",
        "noname.zip": "tabela_invalida",
    }
    budget = {r.caminho: r.motivo for r in arch.violations(archives, listing, budget=3).collect()}
    assert budget["good.zip"] == "acima_do_limite"
    manifest = arch.manifest(listing).where("caminho = 'good.zip'").collect()
    assert [(m.membro, m.tabela, m.tamanho) for m in manifest] == [("d/obras.csv", "obras", 6)]


def raw_rows(store, table, columns):
    df = store.read(RAW, table)
    return [tuple(r[c] for c in columns) for r in df.orderBy("posicao").collect()]


@pytest.mark.parametrize(
    "encoding, bom, sep, expected",
    [
        ("utf-8", True, ";", "utf-8"), ("utf-8", False, ",", "utf-8"), ("latin-1", False, "\t", "latin-1"),
        ("cp1252", False, "|", "cp1252"), ("utf-16", False, ";", "utf-16"),
    ],
)
def test_ingest_decodes_every_encoding_and_keeps_file_order(spark, scratch, encoding, bom, sep, expected):
    rows = WORK_ROWS if encoding not in ("latin-1",) else [
        [v.replace("–", "-").replace("“", '"').replace("”", '"') for v in r] for r in WORK_ROWS
    ]
    works = csv_bytes(WORK_HEADER, rows, sep=sep, encoding=encoding, bom=bom)
    areas = csv_bytes(AREA_HEADER, AREA_ROWS, sep=sep, encoding=encoding, bom=bom)
    archive = zip_bytes([("dados/", b""), ("dados/obras.csv", works), ("dados\\Áreas.csv", areas)])
    store = TableStore(spark, scratch)
    results = ingest_archives(store, archive_rows(spark, [("a.zip", archive)]))
    assert results == [{"caminho": "a.zip", "resultado": "loaded"}]
    expected_rows = [tuple(v if v != "" else None for v in r) for r in rows]
    assert raw_rows(store, "obras", WORK_HEADER) == expected_rows
    assert [r.posicao for r in store.read(RAW, "obras").orderBy("posicao").collect()] == [1, 2, 3]
    tables = {r.table_name: r for r in current_tables(store).collect()}
    assert set(tables) == {"obras", "areas"}
    assert (tables["obras"].encoding, tables["obras"].linhas, tables["obras"].colunas) == (expected, 3, 4)
    assert tables["areas"].linhas == 2


def test_failed_archive_keeps_previous_tables_and_unavailable_input_is_stale(spark, scratch):
    first = zip_bytes([("obras.csv", csv_bytes(WORK_HEADER, WORK_ROWS)),
                       ("areas.csv", csv_bytes(AREA_HEADER, AREA_ROWS))])
    only_works = zip_bytes([("obras.csv", csv_bytes(WORK_HEADER, WORK_ROWS[:1]))])
    ragged = zip_bytes([("obras.csv", b"obra_id;data_registro\r\n1;2;3;4\r\n"),
                        ("areas.csv", csv_bytes(AREA_HEADER, AREA_ROWS[:1]))])
    store = TableStore(spark, scratch)
    results = ingest_archives(store, archive_rows(spark, [
        ("1.zip", first), ("2.zip", b""), ("3.zip", ragged), ("4.zip", only_works),
        ("5.zip", zip_bytes([("leia.txt", b"x")])),
    ]))
    assert [r["resultado"] for r in results] == ["loaded", "stale", "failed", "loaded", "failed"]
    tables = {r.table_name: r.caminho for r in current_tables(store).collect()}
    # The works table came from 4.zip; the areas table still from 1.zip (3.zip published nothing).
    assert tables == {"obras": "4.zip", "areas": "1.zip"}
    assert len(raw_rows(store, "areas", AREA_HEADER)) == 2


def test_unavailable_input_without_tables_fails(spark, scratch):
    store = TableStore(spark, scratch)
    results = ingest_archives(store, archive_rows(spark, [("x.zip", b"<html>")]))
    assert results == [{"caminho": "x.zip", "resultado": "failed"}]


def test_rerun_skips_handled_archives(spark, scratch):
    archive = zip_bytes([("obras.csv", csv_bytes(WORK_HEADER, WORK_ROWS)),
                         ("areas.csv", csv_bytes(AREA_HEADER, AREA_ROWS))])
    store = TableStore(spark, scratch)
    df = archive_rows(spark, [("a.zip", archive)])
    assert len(ingest_archives(store, df)) == 1
    seq = store.next_seq()
    assert ingest_archives(store, df) == []
    assert store.next_seq() == seq


def test_landed_files_load_like_archive_rows(spark, scratch):
    import os

    from canteiro.session import fresh_folder

    good = zip_bytes([("obras.csv", csv_bytes(WORK_HEADER, WORK_ROWS, encoding="cp1252")),
                      ("dados\\Áreas.csv", csv_bytes(AREA_HEADER, AREA_ROWS, sep="\t"))])
    landing = fresh_folder(spark, "landing")
    contents = {"1.zip": good, "2.zip": b"<html>", "3.zip": good[: len(good) // 2]}
    for i, (name, data) in enumerate(contents.items()):
        path = os.path.join(landing, name)
        with open(path, "wb") as f:
            f.write(data)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    files = arch.landed_archives(spark, landing + "/*.zip")
    assert files.where("conteudo IS NOT NULL").count() == 0
    checks = {r.caminho.rsplit("/", 1)[-1]: r.motivo
              for r in arch.violations(files, arch.list_members(files)).collect()}
    assert checks == {"1.zip": None, "2.zip": "nao_zip", "3.zip": "nao_zip"}
    from_files = TableStore(spark, scratch)
    results = ingest_archives(from_files, files)
    assert [r["resultado"] for r in results] == ["loaded", "stale", "stale"]
    from_rows = TableStore(spark, fresh_folder(spark, "rows"))
    ingest_archives(from_rows, archive_rows(spark, [("1.zip", good)]))
    for table, columns in (("obras", WORK_HEADER), ("areas", AREA_HEADER)):
        assert raw_rows(from_files, table, columns + ["posicao"]) == raw_rows(from_rows, table, columns + ["posicao"])


def patched(archive: bytes, compression: int | None = None, size: int | None = None) -> bytes:
    """The archive with another compression method or unpacked size in its directory entries."""
    data = bytearray(archive)
    for mark, method, length in ((b"PK\x03\x04", 8, 22), (b"PK\x01\x02", 10, 24)):
        at = data.find(mark)
        while at >= 0:
            if compression is not None:
                data[at + method : at + method + 2] = compression.to_bytes(2, "little")
            if size is not None:
                data[at + length : at + length + 4] = size.to_bytes(4, "little")
            at = data.find(mark, at + 4)
    return bytes(data)


def test_a_bad_member_fails_its_own_archive_only(spark, scratch):
    # Archives damaged on purpose for the test; only the first and last are sound.
    good = b"obra_id;uf\n1;SP\n"
    archives = archive_rows(spark, [
        ("0-good.zip", zip_bytes([("obras.csv", good), ("areas.csv", b"obra_id;metragem\n1;5\n")])),
        ("1-no-bytes.zip", zip_bytes([("obras.csv", b"")])),
        ("2-column-twice.zip", zip_bytes([("obras.csv", b"a;A\n1;2\n")])),
        ("3-unknown-compression.zip", patched(zip_bytes([("obras.csv", good)]), compression=9)),
        ("4-wrong-size.zip", patched(zip_bytes([("obras.csv", good)]), size=len(good) + 3)),
        ("5-blank-last-line.zip", zip_bytes([("obras.csv", b"obra_id;uf\r\n7;RJ\r\n\r\n")])),
    ])
    store = TableStore(spark, scratch)
    results = [r["resultado"] for r in ingest_archives(store, archives)]
    assert results == ["loaded", "failed", "failed", "failed", "failed", "loaded"]
    assert [(r.obra_id, r.uf, r.posicao) for r in store.read(RAW, "obras").collect()] == [("7", "RJ", 1)]
    assert store.read(RAW, "areas").count() == 1


def test_each_archive_is_published_whole(spark, scratch):
    store = TableStore(spark, scratch)
    first = zip_bytes([("obras.csv", b"obra_id;uf\n1;SP\n"), ("areas.csv", b"obra_id;metragem\n1;5\n")])
    archives = archive_rows(spark, [("1.zip", first), ("2.zip", zip_bytes([("obras.csv", b"obra_id;uf\n2;RJ\n")]))])
    commit, seen = store.commit, []

    def watched(job, writes):
        commit(job, writes)
        seen.append(sorted(table for _, table in store.current_paths(RAW)))

    store.commit = watched
    ingest_archives(store, archives)
    assert seen == [["areas", "obras"]] * 2


def test_stale_tables_stand_in_only_where_allowed(spark, scratch):
    store = TableStore(spark, scratch)
    sound = zip_bytes([("obras.csv", b"obra_id;uf\n1;SP\n"), ("areas.csv", b"obra_id;metragem\n1;5\n")])
    archives = archive_rows(spark, [("1.zip", sound), ("2.zip", b"")])
    assert [r["resultado"] for r in ingest_archives(store, archives, allow_stale=False)] == ["loaded", "failed"]


def test_python_gets_few_archives_at_once(spark):
    # Made-up contents of 5 MB each.
    archives = spark.range(0, 6, 1, 1).selectExpr("string(id) caminho", "cast(repeat('x', 5000000) as binary) conteudo")
    arch.list_members(archives)
    sizes = archives.mapInPandas(lambda batches: (b[["caminho"]].assign(caminho=str(len(b))) for b in batches), "caminho string")
    assert max(int(r.caminho) for r in sizes.collect()) <= 2
