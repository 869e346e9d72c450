"""Report sheets: several standard reports in one long-format table, computed in a single pass.

A sheet has the columns `report`, `position` (1-based), `item`, `total` and `mean_size`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import measures
from hitmill.operators.reports import add_month_name
from hitmill.workspace import materialize

NOT_FOUND = "not_found"
HOSTS_PER_MONTH = "hosts_per_month"
SIZE_BY_STATUS = "size_by_status"


@dataclass(frozen=True)
class ReportSection:
    """One report in a sheet, optionally grouped by the column named in `item`.

    A `ranked` section keeps its top groups by total; other sections list all groups in item order.
    With `skip_null`, rows with a null item are excluded.
    """

    name: str
    item: str | None = None
    ranked: bool = False
    skip_null: bool = False


RECORD_SECTIONS = (
    ReportSection("top_paths", "path", ranked=True),
    ReportSection("requests_per_day", "date", skip_null=True),
    ReportSection(HOSTS_PER_MONTH, "month", skip_null=True),
    ReportSection(NOT_FOUND),
    ReportSection("top_hosts", "host", ranked=True),
    ReportSection(SIZE_BY_STATUS, "status"),
)
TABLE_SECTIONS = (
    ReportSection("top_requests", "request", ranked=True),
    ReportSection("requests_per_day", "log_date"),
    ReportSection(HOSTS_PER_MONTH, "month"),
    ReportSection(NOT_FOUND),
    ReportSection("top_hosts", "host", ranked=True),
    ReportSection(SIZE_BY_STATUS, "status"),
)


def build_table_report(stored_rows: DataFrame, top: int = 10) -> DataFrame:
    """Build the six log table reports. The 404 count row is present even for an empty table."""
    aggregates = _aggregate_sections(add_month_name(stored_rows), TABLE_SECTIONS, by=())
    default_404_row = stored_rows.sparkSession.sql(
        f"SELECT '{NOT_FOUND}' AS report, 0 AS total"
    )
    with_default = aggregates.unionByName(default_404_row, allowMissingColumns=True)
    return _rank_section_rows(with_default, TABLE_SECTIONS, by=(), top=top)


def build_record_reports(
    records: DataFrame,
    by: Sequence[str],
    sections: Sequence[ReportSection] = RECORD_SECTIONS,
    top: int = 20,
) -> DataFrame:
    """Build a sheet for each group defined by the `by` columns, such as one per upload."""
    return _rank_section_rows(
        _aggregate_sections(records, sections, by), sections, by, top
    )


def _aggregate_sections(
    df: DataFrame, sections: Sequence[ReportSection], by: Sequence[str]
) -> DataFrame:
    """Aggregate all sections in one pass. Hosts per month still has one row per `visitor`."""
    report = F.col("report")
    total = F.when(report == NOT_FOUND, measures.not_found()).otherwise(F.count("*"))
    group_keys = F.inline(F.array(*map(_section_group_key, sections)))
    return materialize(
        df.select(*by, group_keys, "status", "size_bytes")
        .filter(report.isNotNull())
        .groupBy(*by, "report", "item", "visitor")
        .agg(
            F.when(report != SIZE_BY_STATUS, total).alias("total"),
            F.when(report == SIZE_BY_STATUS, F.avg("size_bytes")).alias("mean_size"),
        )
    )


def _section_group_key(section: ReportSection) -> Column:
    """Return a row's grouping key for the section, or null if the section excludes the row."""
    item = F.col(section.item) if section.item else F.lit(None)
    visitor = F.col("host") if section.name == HOSTS_PER_MONTH else F.lit(None)
    group_key = F.struct(
        F.lit(section.name).alias("report"),
        item.cast("string").alias("item"),
        visitor.cast("string").alias("visitor"),
    )
    return F.when(item.isNotNull(), group_key) if section.skip_null else group_key


def _rank_section_rows(
    aggregates: DataFrame,
    sections: Sequence[ReportSection],
    by: Sequence[str],
    top: int,
) -> DataFrame:
    report, item = F.col("report"), F.col("item")
    is_ranked = report.isin([section.name for section in sections if section.ranked])
    total = F.when(report == HOSTS_PER_MONTH, F.count("visitor")).otherwise(
        F.sum("total")
    )
    unranked_rows = (
        aggregates.filter(~is_ranked)
        .groupBy(*by, "report", "item")
        .agg(total.alias("total"), F.max("mean_size").alias("mean_size"))
    )

    # Spark limits ranked sections to `top` rows before the shuffle. The other sections are bounded
    # by the number of days in the table or by the 1,000 possible status codes.
    section_window = Window.partitionBy(*by, "report")
    by_total = section_window.orderBy(F.desc("total"), item)
    by_item = section_window.orderBy(
        F.when(report == SIZE_BY_STATUS, item.cast("int")), item
    )
    return (
        aggregates.filter(is_ranked)
        .drop("visitor")
        .withColumn("position", F.row_number().over(by_total))
        .filter(F.col("position") <= top)
        .unionByName(unranked_rows.withColumn("position", F.row_number().over(by_item)))
        .select(*by, "report", "position", "item", "total", "mean_size")
    )
