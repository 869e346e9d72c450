"""Log parsing in DuckDB SQL: the CTEs shared by the reference queries.

Defines `fields` (well-formed lines), `records`, `dated` and `page_views` for lenient parsing,
and `raw` and `stored` for strict parsing.
"""

# Whitespace is listed explicitly because DuckDB's \s does not match the vertical tab.
_TOKEN_PATTERN = r"[^\t-\r ]+"
_LINE_PATTERN = rf'(?s)^({_TOKEN_PATTERN}) ({_TOKEN_PATTERN}) ({_TOKEN_PATTERN}) \[(.*?)\] "(.*?)" (\d{{3}}) ({_TOKEN_PATTERN})'
_FIELDS = "'host', 'ident', 'auth_user', 'time', 'request', 'status_text', 'size_text'"
_TIME_PATTERN = r"^(\d\d?)/([A-Za-z]{3})/(\d{4}):(\d\d?):(\d\d?):(\d\d?)(?: Z| ([+-])(\d\d):?(\d\d))?$"

PATH_OF_REQUEST = (
    f"coalesce(regexp_extract_all(request, '{_TOKEN_PATTERN}')[2], request)"
)
DAY_OF_LOG_DATE = r"""
CASE WHEN regexp_matches(log_date, '^\d\d/[A-Za-z]{3}/\d{4}$') AND log_date NOT LIKE '%/0000'
     THEN try_strptime(log_date, '%d/%b/%Y')::DATE END"""


def build_parse_ctes(source: str) -> str:
    """Build the parsing `WITH` clause over `source`, a table or subquery with a `line` column."""
    return rf"""
WITH lines AS (SELECT * FROM {source}),
fields AS (
    SELECT *, concat_ws(chr(9), host, ident, auth_user, "time", request, status_text,
                        CASE size_text WHEN '-' THEN '0' ELSE size_text END) AS clean_line
    FROM (SELECT *, unnest(regexp_extract(line, '{_LINE_PATTERN}(.*)', [{_FIELDS}, 'tail'])) FROM lines)
    WHERE host <> ''
),
clocks AS (
    SELECT *,
        try_strptime(concat_ws(' ', t.d, t.mon, t.y), '%d %b %Y')::DATE AS written_day,
        try_cast(t.h AS INT) AS h, try_cast(t.m AS INT) AS m, try_cast(t.s AS INT) AS s,
        coalesce(try_cast(t.oh AS INT) * 60 + try_cast(t.om AS INT), 0) AS offset_minutes
    FROM (
        SELECT *, regexp_extract("time", '{_TIME_PATTERN}',
                                 ['d', 'mon', 'y', 'h', 'm', 's', 'sign', 'oh', 'om']) AS t
        FROM fields
    )
),
records AS (
    SELECT * EXCLUDE (t, written_day, h, m, s, offset_minutes),
        CASE WHEN t.y <> '0000' AND h < 24 AND m < 60 AND s < 60 AND t.om < '60'
                  AND offset_minutes <= 18 * 60 THEN written_day END AS local_day,
        local_day::VARCHAR AS "date",
        left(local_day::VARCHAR, 7) AS "month",
        (local_day - DATE '1970-01-01') * 86400 + h * 3600 + m * 60 + s
            - offset_minutes * CASE t.sign WHEN '-' THEN -60 ELSE 60 END AS instant,
        make_timestamp(instant * 1000000) AS "datetime",
        regexp_extract_all(request, '{_TOKEN_PATTERN}')[1] AS "method",
        {PATH_OF_REQUEST} AS path,
        regexp_extract_all(request, '{_TOKEN_PATTERN}')[3] AS protocol,
        split_part(path, '?', 1) AS resource,
        try_cast(status_text AS INT) AS status,
        CASE WHEN size_text = '-' THEN 0
             WHEN regexp_matches(size_text, '^[+-]?\d+$') THEN try_cast(size_text AS BIGINT)
        END AS size_bytes,
        CASE WHEN instant IS NOT NULL AND "method" = 'GET' AND status IN (200, 304)
                  AND (resource LIKE '%/' OR resource LIKE '%.html') THEN resource END AS page
    FROM clocks
),
dated AS (SELECT * FROM records WHERE instant IS NOT NULL),
page_views AS (SELECT * FROM records WHERE page IS NOT NULL),
raw AS (
    SELECT * EXCLUDE (f), f.host, f.ident, f.auth_user, f."time", f.request,
        try_cast(f.status_text AS INT) AS status, f.size_text
    FROM (
        SELECT *, CASE WHEN regexp_matches(line, '{_LINE_PATTERN}$')
                       THEN regexp_extract(line, '{_LINE_PATTERN}$', [{_FIELDS}]) END AS f
        FROM lines
    )
),
stored AS (
    SELECT * EXCLUDE ("time", size_text),
        CASE WHEN size_text = '-' THEN 0
             WHEN regexp_matches(size_text, '^[+-]?\d+$') THEN try_cast(size_text AS INT)
        END AS size_bytes,
        nullif(left("time", 11), '') AS log_date
    FROM raw
)"""


PARSE_CTES = build_parse_ctes("log_lines")
STORED_COLUMNS = "host, ident, auth_user, request, status, size_bytes, log_date"
TOTAL_BYTES = "coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes"
NOT_FOUND = "count(*) FILTER (status = 404) AS not_found"
