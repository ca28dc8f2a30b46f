"""Type casting and CSV record validation in plain DuckDB SQL."""

from tillbook.schema import AMOUNT_COLUMNS, DATE_COLUMNS, INTEGER_COLUMNS, SALES_COLUMNS


def cast_to_column_type(column: str, expr: str, max_digits: int = 18) -> str:
    """Return SQL casting a string to a sales column's type, limiting integers to ``max_digits``."""
    trimmed = f"trim({expr}, ' ')"

    def cast_if_matches(pattern: str, cast_expr: str) -> str:
        return (
            f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {cast_expr} END"
        )

    if column in INTEGER_COLUMNS:
        return cast_if_matches(
            rf"-?\d{{1,{max_digits}}}", f"try_cast({trimmed} AS BIGINT)"
        )
    if column in AMOUNT_COLUMNS:
        return cast_if_matches(
            r"-?\d{1,14}(\.\d{1,18})?", f"{trimmed}::DECIMAL(33, 18)"
        )
    if column in DATE_COLUMNS:
        iso_date = cast_if_matches(
            r"\d{4}-\d\d-\d\d", f"try_strptime({trimmed}, '%Y-%m-%d')"
        )
        us_date = cast_if_matches(
            r"\d\d?/\d\d?/\d{4}", f"try_strptime({trimmed}, '%m/%d/%Y')"
        )
        return (
            f"if({trimmed} LIKE '%0000%', NULL, coalesce({iso_date}, {us_date})::DATE)"
        )
    return f"nullif({expr}, '')"


def latin_1_round_trip(expr: str) -> str:
    """Return SQL that simulates writing a string to a Latin-1 CSV file and reading it back."""
    return rf"nullif(regexp_replace({expr}, '[^\x00-\xff]', '?', 'g'), '')"


# Cast via VARCHAR, because DuckDB's direct cast of a wide decimal can miss the nearest double.
PLAIN_SALES_COLUMNS = ", ".join(
    f"{name}::VARCHAR::DOUBLE AS {name}" if name in AMOUNT_COLUMNS else name
    for name in SALES_COLUMNS
)

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_EXPECTED_COLUMNS = str(list(SALES_COLUMNS))
_TYPED_FIELDS = ", ".join(
    f"""{cast_to_column_type(name, f"fields[list_position(names, '{name}')]")} AS {name}"""
    for name in SALES_COLUMNS
)

WITH_RECORDS = f"""
WITH decoded AS (
    SELECT *, array_to_string(
        [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(content), '..')], ''
    ) AS text
    FROM sales_csv),
split AS (
    SELECT *, record_no = min(record_no) OVER (PARTITION BY file_id) AS is_header,
        count(*) OVER (PARTITION BY file_id) - 1 AS records,
        CASE WHEN regexp_full_match(text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text || ',', '({_FIELD_PATTERN}),', 1)
        ] END AS fields
    FROM decoded),
headers AS (
    SELECT file_id, records, content AS header,
        [regexp_replace(lower(trim(field, ' ')), '[ -]', '_', 'g')
            FOR field IN coalesce(fields, [])] AS names,
        [name FOR name IN {_EXPECTED_COLUMNS} IF NOT list_contains(names, name)] AS missing,
        [name FOR name IN names IF len([1 FOR other IN names IF other = name]) > 1] AS repeated,
        [name FOR name IN names IF NOT list_contains({_EXPECTED_COLUMNS}, name)] AS extra,
        len(missing) + len(repeated) = 0 AS accepted
    FROM split WHERE is_header),
judged AS (
    SELECT file_id, record_no, content, fields, names, CASE
        WHEN NOT accepted THEN 'bad_header'
        WHEN octet_length(content) = 0 THEN 'empty'
        WHEN content = header THEN 'repeated_header'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) <> len(names) THEN 'field_count' END AS reason
    FROM split JOIN headers USING (file_id) WHERE NOT is_header),
loaded AS (SELECT {_TYPED_FIELDS} FROM judged WHERE reason IS NULL)"""

CSV_HEADER_CHECK_SQL = f"""{WITH_RECORDS}
    SELECT file_id, records,
        array_to_string(list_sort(list_distinct(missing)), ',') AS missing,
        array_to_string(list_sort(list_distinct(repeated)), ',') AS repeated,
        array_to_string(list_sort(list_distinct(extra)), ',') AS extra, accepted
    FROM headers"""

CONFORM_SCHEMA_SQL = f"""
    SELECT import_no, {PLAIN_SALES_COLUMNS} FROM (
        SELECT import_no, {", ".join(f"{cast_to_column_type(name, name)} AS {name}" for name in SALES_COLUMNS)}
        FROM sales_text WHERE lower(trim(sales_text.row_id, ' ')) IS DISTINCT FROM 'row id')"""

_TYPED_COLUMNS = (*INTEGER_COLUMNS, *AMOUNT_COLUMNS, *DATE_COLUMNS)
_EXPORTED_COLUMNS = ", ".join(
    name if name in _TYPED_COLUMNS else f"{latin_1_round_trip(name)} AS {name}"
    for name in SALES_COLUMNS
)

CSV_FOLDER_ROUND_TRIP_SQL = f"""
    SELECT {PLAIN_SALES_COLUMNS} FROM (SELECT {_EXPORTED_COLUMNS} FROM sales_raw)"""
