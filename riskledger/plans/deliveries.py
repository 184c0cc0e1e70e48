"""Reports for auditing a delivered export before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators import deliveries
from riskledger.operators.parsing import accepted, parse_table
from riskledger.sources.exports import filter_data_lines
from riskledger.sources.schemas import DATE, SCHEMAS, TEXT
from riskledger.sources.tables import read_table, read_tables

LINES_WITH_HEADER_SQL = """
SELECT *, string_split(line, ',') AS fields,
    first(line) OVER from_top AS header, first(line_id) OVER from_top AS header_id
FROM csv_lines WINDOW from_top AS (PARTITION BY file_name ORDER BY line_id)
"""

DATA_LINES_SQL = (
    f"SELECT * FROM ({LINES_WITH_HEADER_SQL}) WHERE NOT contains(header, line)"
)


def integer_sql(expr: str, sql_type: str) -> str:
    """Build a SQL expression that parses a string as an integer, returning null if invalid."""
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"(CASE WHEN {is_integer} THEN try_cast(trim({expr}) AS {sql_type}) END)"


def parsed_table_sql(table: str, lines_sql: str = DATA_LINES_SQL) -> str:
    """Build SQL that parses a table's lines to ``line_id``, typed columns and ``reject_reason``."""
    select_exprs = []
    reject_conditions = {"bad_number": ["false"], "bad_date": ["false"]}
    for position, column in enumerate(SCHEMAS[table], 1):
        field = f"fields[{position}]"
        if column.dataType == TEXT:
            value = f"nullif({field}, '')"
        elif column.dataType == DATE:
            date_expr = f"try_cast({field} AS DATE)"
            value = f"(CASE WHEN length({field}) = 10 AND {date_expr}::VARCHAR = {field} THEN {date_expr} END)"
            reject_conditions["bad_date"].append(f"{field} <> '' AND {value} IS NULL")
        else:
            value = integer_sql(field, column.dataType.simpleString())
            reject_conditions["bad_number"].append(f"{field} <> '' AND {value} IS NULL")
        select_exprs.append(
            f"CASE WHEN reject_reason IS NULL THEN {value} END AS {column.name}"
        )
    return f"""
    SELECT line_id, {", ".join(select_exprs)}, reject_reason FROM (
        SELECT *, CASE
            WHEN len(fields) < {len(SCHEMAS[table])} THEN 'short'
            WHEN fields[1] = '' THEN 'no_id'
            WHEN {" OR ".join(reject_conditions["bad_number"])} THEN 'bad_number'
            WHEN {" OR ".join(reject_conditions["bad_date"])} THEN 'bad_date'
        END AS reject_reason
        FROM ({lines_sql}) WHERE file_name = '{table}.csv'
    )
    """


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all export lines by category: header, fragment, empty, short, long or complete."""
    return deliveries.audit_lines(read_table(spark, data_dir, "csv_lines"))


CSV_LINE_AUDIT_SQL = f"""
SELECT file_name, CASE
        WHEN line_id = header_id THEN 'header'
        WHEN line = '' THEN 'empty'
        WHEN line = header THEN 'repeated_header'
        WHEN contains(header, line) THEN 'header_fragment'
        WHEN len(fields) < len(string_split(header, ',')) THEN 'short'
        WHEN len(fields) > len(string_split(header, ',')) THEN 'long'
        ELSE 'complete'
    END AS kind,
    count(*) AS line_count, min(line_id) AS first_line_id
FROM ({LINES_WITH_HEADER_SQL}) GROUP BY ALL
"""


def appended_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, duplicate and changed lines in each run appended to an export file."""
    return deliveries.compare_runs(read_table(spark, data_dir, "csv_lines"))


APPENDED_RUNS_SQL = f"""
WITH in_runs AS (
    SELECT *, NOT contains(header, line) AS is_data,
        count(*) FILTER (line = header) OVER (PARTITION BY file_name ORDER BY line_id) AS run_no
    FROM ({LINES_WITH_HEADER_SQL})
), compared AS (
    SELECT *,
        run_no > min(run_no) OVER (PARTITION BY file_name, is_data, line) AS text_seen,
        run_no > min(run_no) OVER (PARTITION BY file_name, is_data, fields[1]) AS id_seen
    FROM in_runs
)
SELECT file_name, run_no, min(line_id) AS first_line_id,
    count(*) FILTER (is_data AND NOT id_seen) AS new_lines,
    count(*) FILTER (is_data AND text_seen) AS repeated_lines,
    count(*) FILTER (is_data AND id_seen AND NOT text_seen) AS changed_lines
FROM compared GROUP BY ALL
"""


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field-level changes an incoming customers file would make to stored profiles."""
    customers, lines = read_tables(spark, data_dir, "customers", "csv_lines")
    incoming_customers = accepted(
        parse_table(filter_data_lines(lines, "customers"), "customers")
    )
    return deliveries.build_change_log(customers, incoming_customers, "customers")


CUSTOMER_CHANGE_LOG_SQL = f"""
WITH delivered AS (
    SELECT * FROM ({parsed_table_sql("customers")}) WHERE reject_reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY customerid)
)
""" + " UNION ALL ".join(
    f"""
    SELECT customerid, '{column}' AS column_name, max(was)::VARCHAR AS old_value,
        {column}::VARCHAR AS new_value
    FROM delivered JOIN (
        SELECT customerid, CASE WHEN {column}::VARCHAR <> '' THEN {column} END AS was FROM customers
    ) USING (customerid)
    GROUP BY customerid, {column} HAVING bool_and(was IS DISTINCT FROM {column})
    """ for column in SCHEMAS["customers"].names[1:]
)
