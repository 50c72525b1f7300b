"""Loading landed archives into raw all-text tables.

All archives of a run are checked, unpacked, decoded and parsed in parallel
first. Then each archive is settled in arrival order (``recebido_em``, ties by
``caminho``): an accepted archive publishes all of its tables in one commit
and replaces only the tables it holds; a rejected one publishes nothing, so
the previously published tables stay current. When an archive's input is
unavailable (empty, cut short or not a ZIP) the run falls back to the tables
already published, provided every required table can be read; member or
parse errors never fall back.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import ChainMap
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteiro.operators.relational import DEFAULT_CUTOFF
from canteiro.plans.base import BASE_NAMESPACE, BASE_TABLE, base_works
from canteiro.plans.store import MARK, REPLACE, TableStore, Write
from canteiro.session import at_once, fresh_folder
from canteiro.sources import archives as arch
from canteiro.sources.csv import (
    FAULTY,
    FOLDER,
    NUMBER,
    POSITION,
    dialects,
    position_column,
    read_records,
    table_columns,
    unused,
    value_column,
)
from canteiro.sources.members import land_members, valid_csv_members
from canteiro.sources.records import PIECE_BYTES, header_fields
from canteiro.sources.tables import ARCHIVES, read_table

RAW = "raw"
JOB = "ingest"
# Raw tables the later jobs need.
REQUIRED_TABLES = ("obras", "areas")
LOADED, STALE, FAILED = "loaded", "stale", "failed"
# Partition columns of the staged raw records: the landed file of each member, and
# whether the record has a wrong number of fields.
MEMBER_PART = "membro_arquivo"
FAULTY_PART = "malformado"


class ArchiveRun:
    """The checked, landed and parsed members of a set of archives."""

    def __init__(self, store: TableStore, archives: DataFrame, budget: int = 0,
                 prefix: str = arch.DIGIT_PREFIX, piece_bytes: int = PIECE_BYTES):
        self.store = store
        self.piece_bytes = piece_bytes
        self.spark = store.spark
        self.archives = archives
        self.budget = budget
        self.prefix = prefix
        self._listing = None
        self._members = None
        self.landing = f"{store.root}/_landing/{id(self):x}"

    @property
    def listing(self) -> DataFrame:
        if self._listing is None:
            path = self.store.stage(arch.list_members(self.archives, prefix=self.prefix))
            self._listing = self.spark.read.parquet(path)
        return self._listing

    @property
    def checks(self) -> DataFrame:
        return arch.violations(self.archives, self.listing, self.budget)

    @property
    def members(self) -> DataFrame:
        """Landed members with encoding and dialect; landed once per run."""
        if self._members is None:
            members = valid_csv_members(self.archives, self.listing, self.checks)
            tasks = max(1, self.spark.sparkContext.defaultParallelism)
            landed = land_members(members, self.landing, tasks, self.piece_bytes)
            path = self.store.stage(landed)
            self._members = dialects(self.spark.read.parquet(path))
        return self._members

    def _dialect_groups(self, members: list[T.Row]) -> dict[tuple[str, tuple[str, ...]], list[T.Row]]:
        """Landed members by delimiter and header fields: each group is one scan."""
        groups: dict[tuple[str, tuple[str, ...]], list[T.Row]] = {}
        for m in members:
            fields = tuple(header_fields(m.cabecalho_linha, m.delimitador))
            groups.setdefault((m.delimitador, fields), []).append(m)
        return groups

    def rows(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Records of every member of ``table``: caminho, posicao, FAULTY and the named columns (NULL where missing)."""
        # One row per landed member: metadata for planning the CSV scans.
        landed = self.members.where(F.col("arquivo").isNotNull() & (F.col("tabela") == table)).collect()
        out = self.spark.createDataFrame([], ", ".join(
            ["caminho string", f"{POSITION} bigint", f"{FAULTY} boolean", *(f"`{c}` string" for c in columns)]
        ))
        for (delimiter, fields), members in self._dialect_groups(landed).items():
            owners = self.spark.createDataFrame(
                [(m.arquivo.rsplit("/", 1)[-1], m.caminho) for m in members], f"{FOLDER} string, caminho string"
            )
            scanned = read_records(self.spark, [m.arquivo for m in members], delimiter, len(fields))
            places = {name: value_column(i) for i, name in enumerate(fields)}
            values = [(F.col(places[c]) if c in places else F.lit(None).cast("string")).alias(c) for c in columns]
            # One row per landed member: bounded by the member list.
            named = scanned.join(F.broadcast(owners), FOLDER)
            out = out.unionByName(named.select("caminho", F.col(NUMBER).alias(POSITION), FAULTY, *values))
        return out

    def stage_tables(self, members: list[T.Row]) -> dict[str, tuple[int, int, str | None]]:
        """Write the records of ``members`` once, ready to publish.

        One Spark job per CSV dialect and header, all at the same time, writes every
        member of that kind in parallel, one folder per member (partitioned by landed member),
        with the header's columns and the position only. Records with a wrong number
        of fields go to a folder of their own. Returns by landed member the number
        of records, how many of them are faulty, and the folder of the sound ones.
        """

        def stage(delimiter: str, fields: tuple[str, ...], group: list[T.Row]) -> dict[str, tuple[int, int, str | None]]:
            staged = {}
            names = table_columns(fields)
            member_part, faulty_part = unused(MEMBER_PART, names), unused(FAULTY_PART, names)
            rows = read_records(self.spark, [m.arquivo for m in group], delimiter, len(fields))
            values = [value_column(i) for i in range(len(fields))]
            named = rows.select(*values, NUMBER, FOLDER, F.col(FAULTY).cast("int")).toDF(*names, member_part, faulty_part)
            path = self.store.stage(named, partition_by=[member_part, faulty_part])
            written = self.spark.read.schema(f"`{names[-1]}` bigint, `{member_part}` string, `{faulty_part}` int").parquet(path)
            counts = written.groupBy(member_part, faulty_part).count().collect()
            found = {(member, faulty): count for member, faulty, count in counts}
            for m in group:
                name = m.arquivo.rsplit("/", 1)[-1]
                sound, faulty = found.get((name, 0), 0), found.get((name, 1), 0)
                folder = f"{path}/{member_part}={name}/{faulty_part}=0" if sound else None
                staged[m.arquivo] = sound + faulty, faulty, folder
            return staged

        groups = self._dialect_groups(members).items()
        return dict(ChainMap(*at_once(self.spark, (partial(stage, *kind, group) for kind, group in groups))))

    def archive_summary(self) -> list[dict]:
        """One entry per archive, in arrival order, with its members' metadata and staged records."""
        checks = {r.caminho: r.motivo for r in self.checks.collect()}
        members: dict[str, list[dict]] = {}
        found = self.members.select(
            "caminho", "membro", "tabela", "arquivo", "delimitador", "cabecalho_linha", "encoding", "colunas", "erro"
        ).collect()
        staged = self.stage_tables([m for m in found if m.arquivo is not None])
        for m in found:
            records, faulty, folder = staged.get(m.arquivo, (None, None, None))
            members.setdefault(m.caminho, []).append({
                "membro": m.membro, "tabela": m.tabela, "arquivo": m.arquivo, "delimitador": m.delimitador,
                "cabecalho_linha": m.cabecalho_linha, "encoding": m.encoding, "colunas": m.colunas, "erro": m.erro,
                "linhas": records, "ruins": faulty, "pasta": folder,
            })
        order = self.archives.select("caminho", "recebido_em").orderBy("recebido_em", "caminho").collect()
        out = []
        for a in order:
            ms = members.get(a.caminho, [])
            parse_ok = all(m["erro"] is None and m["arquivo"] is not None and (m["ruins"] or 0) == 0 for m in ms)
            out.append({"caminho": a.caminho, "motivo": checks.get(a.caminho), "parse_ok": parse_ok, "members": ms})
        return out


def _required_readable(store: TableStore, required: Sequence[str]) -> bool:
    """True when every required raw table is published and can be read; an
    empty table passes."""
    for table in required:
        if not store.has_table(RAW, table):
            return False
        try:
            store.read(RAW, table).limit(1).collect()
        except Exception:
            return False
    return True


def handled_archives(store: TableStore) -> dict[str, str]:
    """Archives already settled by earlier runs, with their result."""
    out = {}
    for m in store.marked(JOB, "archive"):
        note = json.loads(m.note)
        out[note["caminho"]] = note["resultado"]
    return out


def ingest_archives(store: TableStore, archives: DataFrame, budget: int = 0,
                    required: Sequence[str] = REQUIRED_TABLES,
                    prefix: str = arch.DIGIT_PREFIX, stop_after: int | None = None,
                    allow_stale: bool = True,
                    after_each: Callable[[dict], None] | None = None) -> list[dict]:
    """Settle every archive not yet handled, in arrival order.

    Returns one entry per archive settled in this call: caminho and resultado
    (loaded, stale or failed). Without ``allow_stale`` an unavailable archive fails
    even where older tables could stand in. ``stop_after`` ends the run after that many
    archives, as a stop would. ``after_each`` is called with each entry once its archive is
    settled, while the raw tables are those that this archive left.
    """
    done = handled_archives(store)
    pending = archives.join(
        store.spark.createDataFrame([(c,) for c in done], "caminho string"), "caminho", "left_anti"
    ) if done else archives
    run = ArchiveRun(store, pending, budget, prefix)
    summary = run.archive_summary()
    if stop_after is not None:
        summary = summary[:max(0, stop_after)]
    results = []
    try:
        for a in summary:
            if a["motivo"] in arch.UNAVAILABLE:
                result = STALE if allow_stale and _required_readable(store, required) else FAILED
            elif a["motivo"] is not None or not a["parse_ok"]:
                result = FAILED
            else:
                result = LOADED
            writes = []
            if result == LOADED:
                for m in a["members"]:
                    note = json.dumps({"caminho": a["caminho"], "membro": m["membro"], "encoding": m["encoding"],
                                       "linhas": m["linhas"], "colunas": m["colunas"]})
                    frame = None if m["pasta"] else _empty_member_table(store.spark, m)
                    writes.append(Write(RAW, m["tabela"], frame, REPLACE, note=note, path=m["pasta"]))
            writes.append(Write("", "archive", None, MARK,
                                note=json.dumps({"caminho": a["caminho"], "resultado": result})))
            store.commit(JOB, writes)
            results.append({"caminho": a["caminho"], "resultado": result})
            if after_each:
                after_each(results[-1])
    finally:
        store.discard(run.landing)
    return results


def _empty_member_table(spark: SparkSession, member: dict) -> DataFrame:
    """The raw table of a member with a header and no records."""
    *names, position = table_columns(header_fields(member["cabecalho_linha"], member["delimitador"]))
    schema = T.StructType([*(T.StructField(c, T.StringType()) for c in names), T.StructField(position, T.LongType())])
    return spark.createDataFrame([], schema)


# -- reports ------------------------------------------------------------------

def current_tables(store: TableStore) -> DataFrame:
    """One row per current raw table: table_name, caminho, encoding, linhas, colunas."""
    rows = []
    current = store.current_paths(RAW)
    for r in store.log().where((F.col("namespace") == RAW) & (F.col("mode") == REPLACE)).collect():
        if r.path in current[RAW, r.table_name].values():
            note = json.loads(r.note)
            rows.append((r.table_name, note["caminho"], note["encoding"], note["linhas"], note["colunas"]))
    return store.spark.createDataFrame(
        rows, "table_name string, caminho string, encoding string, linhas bigint, colunas int"
    )


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVES)


def _run(spark: SparkSession, folder: str) -> ArchiveRun:
    return ArchiveRun(TableStore(spark, fresh_folder(spark, "archives")), _archives(spark, folder))


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """CSV members of every archive that opens as a ZIP, with their table names."""
    return arch.manifest(arch.list_members(_archives(spark, folder)))


def archive_violations(spark: SparkSession, folder: str) -> DataFrame:
    """The first rule each landed archive breaks, or none."""
    archives = _archives(spark, folder)
    return arch.violations(archives, arch.list_members(archives))


def member_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Each CSV member of the valid archives unpacked and checked against its declared size."""
    return _run(spark, folder).members.select("caminho", "membro", "declarado", "extraido", "confere")


def encoding_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The text encoding of each CSV member of the valid archives."""
    return _run(spark, folder).members.select("caminho", "membro", "encoding", "com_bom")


def decode_members(spark: SparkSession, folder: str) -> DataFrame:
    """Each CSV member decoded to Unicode and landed as UTF-8."""
    return _run(spark, folder).members.select(
        "caminho", "membro", "encoding", F.col("extraido").alias("bytes"), "caracteres", "linhas_fisicas"
    )


def csv_dialect(spark: SparkSession, folder: str) -> DataFrame:
    """Delimiter and header of each decoded CSV member."""
    return _run(spark, folder).members.select("caminho", "membro", "delimitador", "colunas", "cabecalho")


def _load_members(spark: SparkSession, folder: str, table: str, columns: Sequence[str]) -> DataFrame:
    """Records of one table's members, without the archives that hold a faulty member of any table."""
    run = _run(spark, folder)
    members = run.members.collect()
    staged = run.stage_tables([m for m in members if m.arquivo is not None])
    rejected = {m.caminho for m in members if m.arquivo is None or staged[m.arquivo][1]}
    rows = run.rows(table, columns)
    return rows.where(~F.col("caminho").isin(*rejected)).select("caminho", POSITION, *columns)


WORKS_MEMBER_COLUMNS = [
    "obra_id", "data_registro", "data_inicio", "ni_responsavel", "qualificacao_responsavel",
    "nome_empresarial", "municipio_codigo", "municipio", "uf", "cep", "logradouro", "numero",
    "bairro", "complemento", "situacao", "data_situacao", "area_total", "unidade_medida", "obra_vinculada",
]
AREA_MEMBER_COLUMNS = ["obra_id", "categoria", "destinacao", "tipo_area", "tipo_area_complementar", "metragem"]


def load_works_members(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every valid archive's works CSV, all text, with file positions."""
    return _load_members(spark, folder, "obras", WORKS_MEMBER_COLUMNS)


def load_area_members(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every valid archive's areas CSV, all text, with file positions."""
    return _load_members(spark, folder, "areas", AREA_MEMBER_COLUMNS)


def _ingested(spark: SparkSession, folder: str) -> tuple[TableStore, list[dict]]:
    store = TableStore(spark, fresh_folder(spark, "raw"))
    return store, ingest_archives(store, _archives(spark, folder))


def ingest_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Current raw tables after loading every landed archive in arrival order."""
    store, _ = _ingested(spark, folder)
    return current_tables(store)


def stale_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive, in arrival order: loaded, kept the previous tables (stale), or failed."""
    _, results = _ingested(spark, folder)
    rows = [(r["caminho"], r["resultado"], r["resultado"] == LOADED) for r in results]
    return spark.createDataFrame(rows, "caminho string, resultado string, fresco boolean")


def raw_tables_available(spark: SparkSession, folder: str,
                         required: Sequence[str] = REQUIRED_TABLES) -> DataFrame:
    """Whether each required raw table can be read after loading every archive."""
    store, _ = _ingested(spark, folder)
    current = {r.table_name: r.caminho for r in current_tables(store).collect()}
    rows = [(t, _required_readable(store, [t]), current.get(t)) for t in required]
    return spark.createDataFrame(rows, "table_name string, disponivel boolean, caminho string")


def base_from_raw(store: TableStore, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The base table as the current raw tables give it."""
    works, areas = (store.read(RAW, table) for table in REQUIRED_TABLES)
    return base_works(works.drop(position_column(works)), areas, cutoff, order=position_column(areas))


def base_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The base table built from the raw tables the archive loads published."""
    store, _ = _ingested(spark, folder)
    base = base_from_raw(store)
    store.commit("build_base", [Write(BASE_NAMESPACE, BASE_TABLE, base)])
    return store.read(BASE_NAMESPACE, BASE_TABLE)
