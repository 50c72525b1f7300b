"""Summaries across the register: area and activity by state, owners of companies, and a profile of its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.functions.dates import registration_date
from canteiro.functions.numbers import area_value
from canteiro.operators.components import connected_components
from canteiro.plans.keys import base_rows, works_per_responsible
from canteiro.sources.tables import AREAS, COMPANIES, PARTNERS, WORKS, read_table, stored

COMPANY_ID = r"^[0-9]{14}\z"


def built_area_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Area rows and square metres of recent works per state, year of registration and use.

    A work listed in several rows counts once for each state and year. Area rows are
    summed per work before the join, so a giant work crosses the shuffle as a few rows.
    """
    works = base_rows(read_table(spark, folder, WORKS)).select(
        "obra_id", "uf", F.year("data_registro_dt").alias("ano")
    )
    value = area_value("metragem")
    per_work = read_table(spark, folder, AREAS).groupBy("obra_id", "destinacao").agg(
        F.count(F.lit(1)).alias("areas"),
        F.count_if(value.isNull()).alias("sem_valor"),
        F.sum(value).alias("metros"),
    )
    return works.distinct().join(per_work, "obra_id").groupBy("uf", "ano", "destinacao").agg(
        F.sum("areas").alias("areas"),
        F.sum("sem_valor").alias("sem_valor"),
        F.coalesce(F.sum("metros"), F.lit(0.0)).alias("metros"),
    )


def ownership_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every company with the group that ownership ties it to, and the works the group answers for.

    A group is named after its smallest id; a company without ties is its own group.
    """
    partners = read_table(spark, folder, PARTNERS)
    owned = partners.where(F.col("cnpj_cpf_do_socio").rlike(COMPANY_ID)).select("cnpj", "cnpj_cpf_do_socio")
    works = stored(works_per_responsible(spark, folder).select("cnpj", "obras"), "works-per-company")
    companies = (
        read_table(spark, folder, COMPANIES).select("cnpj")
        .unionByName(partners.select("cnpj"))
        .unionByName(owned.select(F.col("cnpj_cpf_do_socio").alias("cnpj")))
        .unionByName(works.select("cnpj"))
        .distinct()
    )
    ties = connected_components(owned, "cnpj", "cnpj_cpf_do_socio").withColumnRenamed("node", "cnpj")
    grouped = companies.join(ties, "cnpj", "left").join(works, "cnpj", "left")
    grouped = stored(grouped.select("cnpj", F.coalesce("root", "cnpj").alias("grupo"), "obras"), "company-groups")
    totals = grouped.groupBy("grupo").agg(
        F.count(F.lit(1)).alias("empresas"), F.coalesce(F.sum("obras"), F.lit(0)).alias("obras")
    )
    return grouped.select("cnpj", "grupo").join(totals, "grupo").select("cnpj", "grupo", "empresas", "obras")


def works_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Works that start, stop and are under way at the month's end, per state and month in which any starts or stops.

    A work marked ``Ativa`` never stops; any other stops on the date of its status. Rows
    without an id or a readable date, and rows that stop before they start, are left out.
    The rows of a work are cut to stretches of months that do not overlap, so that it
    counts once; adding up starts and ends of stretches then gives the works under way.
    """
    active = F.col("situacao").eqNullSafe("Ativa")
    rows = read_table(spark, folder, WORKS).select(
        "uf", "obra_id", active.alias("active"),
        registration_date("data_inicio").alias("start"),
        F.when(~active, registration_date("data_situacao")).alias("stop"),
    ).where("obra_id IS NOT NULL AND start IS NOT NULL AND (active OR stop >= start)")
    never = F.lit("9999-12-31").cast("date")
    rows = rows.select(
        "uf", "obra_id", F.trunc("start", "month").alias("first"), F.coalesce(F.trunc("stop", "month"), never).alias("end")
    )
    rows = stored(rows.distinct(), "months-of-works")

    earlier = Window.partitionBy("uf", "obra_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("uf", "obra_id", "first").agg(F.max("end").alias("end"))
    stretches = stretches.withColumn("first", F.greatest("first", F.max("end").over(earlier))).where("first < end")

    def counted(found: DataFrame, month: str, started: int, stopped: int, change: int) -> DataFrame:
        return found.where(F.col(month) < never).groupBy("uf", F.col(month).alias("mes")).agg(
            *(F.sum(F.lit(n)).alias(name) for name, n in (("iniciadas", started), ("paradas", stopped), ("change", change)))
        )

    changes = (
        counted(rows.select("uf", "obra_id", "first").distinct(), "first", 1, 0, 0)
        .unionByName(counted(rows.select("uf", "obra_id", "end").distinct(), "end", 0, 1, 0))
        .unionByName(counted(stretches, "first", 0, 0, 1))
        .unionByName(counted(stretches, "end", 0, 0, -1))
    )
    months = changes.groupBy("uf", "mes").agg(*(F.sum(c).alias(c) for c in ("iniciadas", "paradas", "change")))
    so_far = Window.partitionBy("uf").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("uf", "mes", "iniciadas", "paradas", F.sum("change").over(so_far).alias("em_andamento"))


def people_behind_works(spark: SparkSession, folder: str) -> DataFrame:
    """The people behind each company responsible for recent works, and how many steps of ownership away.

    Partners that are companies are followed through their own partners. Each pass goes
    one step further from all companies at once and keeps only companies not reached
    before, so companies that own one another end the search.
    """
    partners = read_table(spark, folder, PARTNERS).select("cnpj", "nome_socio", "cnpj_cpf_do_socio").distinct()
    is_company = F.coalesce(F.col("cnpj_cpf_do_socio").rlike(COMPANY_ID), F.lit(False))
    owners = stored(partners.where(is_company).select(F.col("cnpj").alias("at"), F.col("cnpj_cpf_do_socio").alias("owner")), "owners")
    steps = stored(works_per_responsible(spark, folder).select("cnpj", F.col("cnpj").alias("at"), F.lit(1).alias("nivel")), "reached")
    reached = steps
    while not steps.isEmpty():
        further = steps.join(owners, "at").select("cnpj", F.col("owner").alias("at"), (F.col("nivel") + 1).alias("nivel"))
        steps = stored(further.distinct().join(reached, ["cnpj", "at"], "left_anti"), "reached")
        reached = reached.unionByName(steps)
    people = partners.where(~is_company & F.coalesce("nome_socio", "cnpj_cpf_do_socio").isNotNull())
    behind = reached.join(people.withColumnRenamed("cnpj", "at"), "at")
    return behind.groupBy("cnpj", "nome_socio", "cnpj_cpf_do_socio").agg(F.min("nivel").alias("nivel"))


def profile_register(spark: SparkSession, folder: str) -> DataFrame:
    """What each text column of the works and areas tables holds: one row per column.

    Equal values are counted first, so patterns are tried once per different value.
    """
    counts = None
    for name in (WORKS, AREAS):
        table = read_table(spark, folder, name).drop("linha")
        values = table.unpivot([], table.columns, "coluna", "valor").groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n"))
        # A column of an empty table has its row too.
        values = values.unionByName(spark.createDataFrame([(c, None, 0) for c in table.columns], values.schema))
        values = values.withColumn("tabela", F.lit(name))
        counts = values if counts is None else counts.unionByName(values)

    def rows_with(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    valor = F.col("valor")
    most = F.min(F.when(valor.isNotNull(), F.struct((-F.col("n")).alias("n"), "valor")))
    return counts.groupBy("tabela", "coluna").agg(
        F.sum("n").alias("linhas"),
        rows_with(valor.isNull()).alias("nulos"),
        rows_with(valor.rlike(r"^[ \t\r\n]*\z")).alias("vazios"),
        F.count("valor").alias("distintos"),
        most["valor"].alias("mais_comum"),
        F.coalesce(-most["n"], F.lit(0)).alias("vezes"),
        rows_with(registration_date("valor").isNotNull()).alias("datas"),
        rows_with(area_value("valor").isNotNull()).alias("numeros"),
        F.min(F.length("valor")).alias("menor"),
        F.max(F.length("valor")).alias("maior"),
    )
