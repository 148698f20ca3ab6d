"""Data quality checks for the log tables and incoming files."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import delivery_date
from tidemark.operators import schema_drift
from tidemark.operators.profiling import count_nulls, profile_columns, spelling_variants
from tidemark.operators.quality import (
    evaluate_checks,
    failures_by_source,
    compute_quality_metrics,
)
from tidemark.operators.records import parse_lines
from tidemark.operators.selection import filter_not_null
from tidemark.plans.quarantine import separate_bad_rows
from tidemark.queries import sql
from tidemark.scratch import new_folder
from tidemark.sinks.tables import save_table
from tidemark.sources.schemas import LOG_SCHEMA
from tidemark.sources.tables import LOG_FIELDS, read_table


def _canary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "canary_lines"))


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one row of quality gate metrics for the full log table in a single pass."""
    return compute_quality_metrics(read_table(spark, data_dir, "app_logs"))


DQ_SUMMARY_SQL = f"SELECT {sql.QUALITY_METRICS} FROM app_logs"


def quality_gate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each quality check per delivery date, reporting its observed value and threshold."""
    logs = read_table(spark, data_dir, "app_logs")
    return evaluate_checks(compute_quality_metrics(logs, [delivery_date()]))


QUALITY_GATE_BY_DAY_SQL = f"""
WITH measures AS (
    SELECT CAST(received_at AS DATE) AS delivery_date, {sql.QUALITY_METRICS}
    FROM app_logs GROUP BY ALL),
counts AS (
    SELECT *, ends_with(measure, '_nulls') AS is_rate
    FROM (UNPIVOT measures ON COLUMNS(* EXCLUDE (delivery_date, total_rows))
          INTO NAME measure VALUE n))
SELECT delivery_date, if(is_rate, measure || '_rate', measure) AS check_name, total_rows,
       n / if(is_rate, total_rows, 1) AS observed,
       CAST(if(is_rate, 0.005, 0) AS DOUBLE) AS threshold, observed <= threshold AS passed
FROM counts
"""


def gate_failure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the services that sent the offending rows for each failed check and delivery date."""
    logs = filter_not_null(read_table(spark, data_dir, "app_logs"), "received_at")
    return failures_by_source(
        compute_quality_metrics(logs, [delivery_date(), "service"]), "delivery_date"
    )


GATE_FAILURE_SOURCES_SQL = f"""
WITH measures AS (
    SELECT CAST(received_at AS DATE) AS delivery_date, service, {sql.QUALITY_METRICS}
    FROM app_logs GROUP BY ALL),
sources AS (
    SELECT delivery_date, service, replace(measure, '_nulls', '_nulls_rate') AS check_name,
           total_rows, offending_rows
    FROM (UNPIVOT measures ON COLUMNS(* EXCLUDE (delivery_date, service, total_rows))
          INTO NAME measure VALUE offending_rows))
SELECT *, offending_rows / sum(offending_rows) OVER (PARTITION BY delivery_date, check_name)
          AS share_of_failure
FROM sources SEMI JOIN (SELECT * FROM ({QUALITY_GATE_BY_DAY_SQL}) WHERE NOT passed)
     USING (delivery_date, check_name)
WHERE offending_rows > 0
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the null count of every column in the HTTP logs."""
    return count_nulls(read_table(spark, data_dir, "http_logs"))


NULL_COUNTS_SQL = "SELECT count(*) - count(COLUMNS(*)) FROM http_logs"


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each log field: null, empty and distinct counts, and the most frequent value."""
    return profile_columns(read_table(spark, data_dir, "app_logs"), LOG_FIELDS)


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
           coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
           coalesce(max(n) FILTER (value = ''), 0) AS empty_count, count(value) AS distinct_values,
           first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
    FROM (SELECT CAST({name} AS VARCHAR) AS value, count(*) AS n FROM app_logs GROUP BY ALL)
    """ for name in LOG_FIELDS)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rarer case and whitespace variants of service, level and method in the HTTP logs."""
    logs = read_table(spark, data_dir, "http_logs")
    return spelling_variants(logs, ["service", "level", "method"])


LABEL_VARIANTS_SQL = """
SELECT column_name, variant, count(*) AS variant_logs, first(variant) OVER family AS usual_value,
       first(count(*)) OVER family AS usual_logs
FROM (UNPIVOT (SELECT service, level, method FROM http_logs) ON COLUMNS(*)
      INTO NAME column_name VALUE variant)
GROUP BY column_name, variant
WINDOW family AS (PARTITION BY column_name, lower(trim(variant, e' \\t\\r\\n'))
                  ORDER BY count(*) DESC, variant)
QUALIFY variant <> usual_value
"""


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the logs into clean and quarantine tables, and return the quarantined rows."""
    logs = read_table(spark, data_dir, "app_logs")
    _, quarantined = separate_bad_rows(logs, new_folder(spark, "quarantine"))
    return quarantined


QUARANTINE_BAD_ROWS_SQL = f"""
SELECT {sql.FIELDS}, received_at, list_filter([
    CASE WHEN event_time IS NULL THEN 'bad_timestamp' END,
    CASE WHEN service IS NULL THEN 'null_service' END,
    CASE WHEN response_time_ms IS NULL THEN 'null_response_time' END,
    CASE WHEN response_time_ms < 0 THEN 'negative_response_time' END,
    CASE WHEN response_time_ms > 10000 THEN 'response_time_over_10s' END,
    CASE WHEN level NOT IN ('INFO', 'WARN', 'ERROR') THEN 'invalid_level' END
    ], lambda reason: reason IS NOT NULL) AS reasons
FROM {sql.APP_LOGS} WHERE len(reasons) > 0
"""


def inferred_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each canary file's schema from all of its lines."""
    return schema_drift.infer_file_schemas(_canary_lines(spark, data_dir))


INFERRED_FILE_SCHEMAS_SQL = f"""
SELECT file_name, field,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY field) AS INT) AS ordinal,
       {sql.FIELD_TYPE} AS field_type, count(*) AS present_n
FROM {sql.top_level_values("canary_lines")} GROUP BY file_name, field
"""


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each canary file's schema against every version of the expected schema."""
    schemas = read_table(spark, data_dir, "schema_files")
    return schema_drift.compare_schemas(_canary_lines(spark, data_dir), schemas)


SCHEMA_DIFF_SQL = f"""
WITH documents AS (
    SELECT schema_name, {sql.json_object("body")} AS doc,
           coalesce(doc ->> 'version', 'unknown') AS schema_version
    FROM schema_files),
declared AS (
    SELECT schema_name, entry.value ->> 'name' AS field, entry.value ->> 'type' AS declared_type,
           coalesce(CAST(entry.value -> 'nullable' AS VARCHAR) = 'false', false) AS required
    FROM documents,
         json_each(if(json_type(doc, 'fields') = 'ARRAY', doc -> 'fields', NULL)) AS entry
    WHERE json_type(entry.value, 'name') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY schema_name, field ORDER BY CAST(entry.key AS INT) DESC) = 1),
expected AS (SELECT *, unnest((SELECT list(DISTINCT file_name) FROM canary_lines)) AS file_name
             FROM declared),
found AS (SELECT *, unnest((SELECT list(schema_name) FROM documents)) AS schema_name
          FROM ({INFERRED_FILE_SCHEMAS_SQL})),
issues AS (
    SELECT *, unnest([
        CASE WHEN field_type IS NULL THEN 'missing' WHEN required IS NULL THEN 'extra'
             WHEN field_type IS DISTINCT FROM declared_type THEN 'type' END,
        CASE WHEN field_type IS NOT NULL AND required THEN 'nullable' END]) AS issue
    FROM expected FULL JOIN found USING (file_name, schema_name, field))
SELECT file_name, schema_name, schema_version, field, issue,
       if(issue = 'nullable', 'false', declared_type) AS expected,
       if(issue = 'nullable', 'true', field_type) AS actual, issue <> 'extra' AS fails
FROM issues JOIN documents USING (schema_name) WHERE issue IS NOT NULL
"""


def field_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, mistyped and valid values per canary file and expected field."""
    return schema_drift.count_field_conformance(_canary_lines(spark, data_dir))


FIELD_CONFORMITY_SQL = " UNION ALL ".join(f"""
    SELECT file_name, '{field.name}' AS field, count(doc) - count(kind) AS absent_n,
           count(*) FILTER (kind = 'null') AS null_n,
           count(*) FILTER (kind NOT IN ('null', '{field.type}')) AS bad_type_n,
           count(*) FILTER (kind = '{field.type}') AS ok_n
    FROM (SELECT *, {sql.json_kind(f"(doc -> '{field.name}')")} AS kind
          FROM (SELECT file_name, {sql.json_object("line")} AS doc FROM canary_lines))
    GROUP BY file_name
    """ for field in LOG_SCHEMA.fields)


def file_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the schema check, quality metrics and gate result for each canary file."""
    reports = schema_drift.build_file_reports(_canary_lines(spark, data_dir))
    return save_table(reports, new_folder(spark, "file-reports"))


FILE_QUALITY_REPORTS_SQL = f"""
WITH lines AS (SELECT * FROM {sql.parsed_lines("canary_lines")}),
broken AS (SELECT file_name, count(*) AS n FROM lines WHERE doc IS NULL GROUP BY ALL),
measures AS (SELECT file_name, {sql.QUALITY_METRICS}
             FROM lines WHERE doc IS NOT NULL GROUP BY ALL),
names AS (SELECT file_name, {sql.FIELD_LISTS}
          FROM (SELECT DISTINCT file_name FROM canary_lines)
          LEFT JOIN {sql.top_level_values("canary_lines")} USING (file_name)
          LEFT JOIN {sql.EXPECTED_FIELDS} USING (field)
          GROUP BY file_name),
reports AS (
    SELECT file_name, coalesce(n, 0) AS broken_lines,
           len(missing_fields) + len(mistyped_fields) = 0 AS schema_ok,
           missing_fields, extra_fields, mistyped_fields,
           coalesce(COLUMNS('(_rows|_nulls|_count)$'), 0)
    FROM names LEFT JOIN broken USING (file_name) LEFT JOIN measures USING (file_name))
SELECT *, {sql.FAILED_CHECKS} AS failed_checks, len(failed_checks) = 0 AS quality_passed
FROM reports
"""
