"""Content queries: top paths, broken links, bandwidth, referrers and caching."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import caching, content
from hitmill.queries.line_sql import NOT_FOUND, PARSE_CTES, TOTAL_BYTES
from hitmill.sources.dataset import read_records, read_table


def top_paths_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 paths per day, with each path's rank on the previous day."""
    return content.top_paths_per_day(read_records(spark, data_dir))


TOP_PATHS_PER_DAY_SQL = f"""{PARSE_CTES},
ranked AS (
    SELECT local_day, path, count(*) AS requests,
        row_number() OVER (PARTITION BY local_day ORDER BY count(*) DESC, path) AS place,
        count(*) / sum(count(*)) OVER (PARTITION BY local_day) AS "share"
    FROM dated GROUP BY local_day, path
)
SELECT t.local_day::VARCHAR AS "date", t.place::INT AS "position", t.path, t.requests, t."share",
    y.place AS previous_position
FROM ranked t LEFT JOIN ranked y ON y.path = t.path AND y.local_day = t.local_day - 1
WHERE t.place <= 10
"""


def broken_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List resources that returned 404, with the time of their last successful request, if any."""
    return content.broken_resources(read_records(spark, data_dir))


BROKEN_RESOURCES_SQL = f"""{PARSE_CTES}
SELECT resource, {NOT_FOUND}, count(DISTINCT host) FILTER (status = 404) AS unique_hosts,
    min("datetime") FILTER (status = 404) AS first_404,
    max("datetime") FILTER (status = 404) AS last_404,
    max("datetime") FILTER (status BETWEEN 200 AND 399) AS last_ok
FROM records GROUP BY resource HAVING not_found > 0
"""


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 404 responses by referring page and requested resource."""
    return content.broken_links(read_records(spark, data_dir))


BROKEN_LINKS_SQL = f"""{PARSE_CTES}
SELECT split_part(split_part(split_part(tail, '"', 2), '?', 1), '#', 1) AS referrer, resource,
    count(*) AS not_found, count(DISTINCT host) AS unique_hosts, max("datetime") AS last_404
FROM records
WHERE status = 404 AND tail LIKE ' "%"%' AND regexp_matches(referrer, '^[Hh][Tt][Tt][Pp][Ss]?://.')
GROUP BY referrer, resource
"""


def directory_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests and bytes for each site directory, including its subdirectories."""
    return content.directory_bandwidth(read_records(spark, data_dir))


DIRECTORY_BANDWIDTH_SQL = f"""{PARSE_CTES},
nested AS (
    SELECT resource, status, size_bytes, parts, unnest(range(1, len(parts))) AS slashes
    FROM (SELECT *, string_split(resource, '/') AS parts FROM records WHERE resource LIKE '/%')
)
SELECT array_to_string(parts[:slashes], '/') || '/' AS directory, (slashes - 1)::INT AS depth,
    count(*) AS requests, count(DISTINCT resource) AS resources,
    count(*) FILTER (status = 304) AS not_modified, {TOTAL_BYTES}
FROM nested GROUP BY 1, 2
"""


def size_percentiles_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the stored response sizes per status."""
    return content.size_percentiles_by_status(
        read_table(spark, data_dir, "processed_logs")
    )


SIZE_PERCENTILES_BY_STATUS_SQL = """
SELECT status, n AS responses, sizes[1] AS min_size, sizes[(n * 50 + 99) // 100] AS p50,
    sizes[(n * 95 + 99) // 100] AS p95, sizes[(n * 99 + 99) // 100] AS p99, sizes[n] AS max_size
FROM (
    SELECT status, count(*) AS n, list(size_bytes::BIGINT ORDER BY size_bytes) AS sizes
    FROM processed_logs WHERE size_bytes IS NOT NULL GROUP BY status
)
"""


def referrer_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, distinct hosts and 404 responses by referring site."""
    return content.referrer_sites(read_records(spark, data_dir))


REFERRER_SITES_SQL = f"""{PARSE_CTES},
referred AS (
    SELECT host, status,
        regexp_extract(split_part(tail, '"', 2), '^[Hh][Tt][Tt][Pp][Ss]?://([^/:?#]*)', 1) AS name
    FROM records WHERE tail LIKE ' "%"%'
)
SELECT nullif(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
        AS site,
    count(*) AS requests, count(DISTINCT host) AS unique_hosts, {NOT_FOUND}
FROM referred GROUP BY 1
"""


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the requests and bytes saved by a cache with a TTL of a minute, an hour or a day."""
    return caching.cache_savings(read_records(spark, data_dir))
