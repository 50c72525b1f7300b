"""SQL fragments (DuckDB dialect) shared by the reference SQL of the queries.

The reference SQL states what a query returns over the stored tables, so that
tests can compare each Spark plan with an independent engine.
"""

# A registration date text that reads as a date: yyyy-MM-dd or yyyy/MM/dd,
# optionally followed by a space or T and a clock time.
REGISTRATION_DATE_SQL = (
    "CASE WHEN regexp_full_match({col}, "
    "'[0-9]{{4}}(-[0-9]{{2}}-[0-9]{{2}}|/[0-9]{{2}}/[0-9]{{2}})"
    "([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,9}})?)?)?') "
    "THEN try_cast(replace(substr({col}, 1, 10), '/', '-') AS DATE) END"
)


def registration_date_sql(col: str) -> str:
    return REGISTRATION_DATE_SQL.format(col=col)


# Base rows: works registered on or after 2020-01-01, repeats kept.
BASE_ROWS_SQL = (
    "SELECT *, " + registration_date_sql("data_registro") + " AS data_registro_dt "
    "FROM obras WHERE " + registration_date_sql("data_registro") + " >= DATE '2020-01-01'"
)

# Base rows with a 14-digit company key.
KEYED_BASE_ROWS_SQL = (
    "SELECT * FROM (SELECT *, regexp_replace(ni_responsavel, '[^0-9]', '', 'g') AS cnpj "
    "FROM (" + BASE_ROWS_SQL + ")) WHERE length(cnpj) = 14"
)
