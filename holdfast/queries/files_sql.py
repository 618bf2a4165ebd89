"""DuckDB SQL reference implementations of the file queries."""

from holdfast.queries.defaults_sql import (
    CATEGORIES,
    DECLINED_SERVICE_COUNT,
    SERVICES,
    AVG_MONTHLY_SPEND,
    parse_amount,
    field_name,
)

_COLUMNS = f"customer_id, {CATEGORIES}, senior_citizen, tenure, monthly_charges, total_charges, churn".split(
    ", "
)
_FIELDS = ", ".join(
    f"cells[list_position(header, '{field_name(column)}')] AS {column}"
    for column in _COLUMNS
)
_SERVICE_FIELDS = [field_name(column) for column in SERVICES.split(", ")]


def _parse_integer(column: str) -> str:
    return f"if({parse_amount(column)} = trunc({parse_amount(column)}), try_cast({parse_amount(column)} AS INT), NULL) AS {column}"


CSV_ROWS = rf"""
    file_lines AS (
        SELECT file_path,
               [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{{feff}}', ''), '\r?\n|\r$')
                IF line != ''] AS lines
        FROM landed_files),
    records AS (
        SELECT file_path, row_no,
               [if(f[2] = '"', replace(regexp_replace(f[3:], '"$', ''), '""', '"'), f[2:])
                FOR f IN regexp_extract_all(',' || line, ',(?:"(?:[^"]|"")*"?|[^,]*)')] AS fields
        FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no FROM file_lines)),
    headers AS (
        SELECT file_path, coalesce(fields, []) AS header,
               [name FOR name IN ['customerID', 'tenure', 'MonthlyCharges', 'TotalCharges', 'Churn']
                IF NOT list_contains(header, name)] AS lacking
        FROM landed_files LEFT JOIN (FROM records WHERE row_no = 0) USING (file_path)),
    texts AS (
        SELECT file_path, row_no, {_FIELDS}, len(list_intersect(header, {_SERVICE_FIELDS})) AS n_services
        FROM (SELECT *, [if(f IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, f)
                         FOR f IN fields] AS cells
              FROM records JOIN headers USING (file_path) WHERE row_no > 0)),
    csv_rows AS (
        SELECT * REPLACE ({_parse_integer("senior_citizen")}, {_parse_integer("tenure")},
                          {parse_amount("monthly_charges")} AS monthly_charges)
        FROM texts)"""
VALIDATED_FILES = f"""{CSV_ROWS},
    first_in_file AS (SELECT DISTINCT ON (file_path, customer_id) * FROM csv_rows ORDER BY row_no),
    refused AS (
        SELECT file_path, 'SYS-101' AS error_code, lacking AS offenders FROM headers WHERE len(lacking) > 0
        UNION ALL
        SELECT file_path, 'SYS-102', list_sort(list(DISTINCT coalesce(churn, '')))
        FROM first_in_file JOIN headers USING (file_path)
        WHERE len(lacking) = 0 AND coalesce(churn, '') NOT IN ('Yes', 'No') GROUP BY file_path)"""

VERIFY_LANDED_FILES = """
    SELECT file_path,
           CASE WHEN content IS NULL THEN 'missing' WHEN file_manifest.file_path IS NULL THEN 'unlisted'
                WHEN sha256(content) = sha256 THEN 'ok' ELSE 'mismatch' END AS status,
           sha256 AS expected_sha256, sha256(content) AS actual_sha256, strlen(content) AS size_bytes
    FROM landed_files FULL JOIN file_manifest USING (file_path)"""

READ_RAW_CSV = f"""
    WITH {CSV_ROWS}
    SELECT file_path, row_no, customer_id, gender, senior_citizen, partner, dependents, tenure, {SERVICES},
           contract, paperless_billing, payment_method, monthly_charges, total_charges, churn
    FROM csv_rows"""

FILE_ERROR_RECORDS = f"""
    WITH {VALIDATED_FILES}
    SELECT file_path, error_code, 'SchemaValidationFault' AS error_type,
           CASE error_code WHEN 'SYS-101' THEN 'Required features missing from input dataset'
                           WHEN 'SYS-102' THEN 'Schema mapping violation detected'
                           ELSE 'Data quality bounds check failed' END AS message,
           offenders,
           'file ' || file_path || CASE error_code
               WHEN 'SYS-101' THEN ' lacks the columns ' || array_to_string(offenders, ', ')
               WHEN 'SYS-102' THEN ' has labels other than Yes and No'
               ELSE ' is listed but has not landed' END AS context
    FROM (FROM refused
          UNION ALL SELECT file_path, 'SYS-103', [] FROM file_manifest ANTI JOIN landed_files USING (file_path))"""

PREPROCESS_LANDED_FILES = f"""
    WITH {VALIDATED_FILES},
    merged AS (
        SELECT DISTINCT ON (customer_id) * REPLACE (coalesce({parse_amount("total_charges")}, 0) AS total_charges)
        FROM first_in_file ANTI JOIN refused USING (file_path) ORDER BY file_path, row_no)
    SELECT file_path, row_no, customer_id, tenure, contract, monthly_charges, total_charges, {AVG_MONTHLY_SPEND},
           (n_services - {DECLINED_SERVICE_COUNT})::INT AS services_subscribed, (churn = 'Yes')::INT AS churn
    FROM merged"""
