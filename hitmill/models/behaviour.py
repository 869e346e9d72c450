"""Client behaviour counts used as model features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions import clock, http, measures


def count_behaviour(records: DataFrame, *keys: str) -> DataFrame:
    """Count requests by type, `distinct_paths`, `active_minutes` and `peak_per_minute` per `keys`.

    Grouping sets aggregate by path and by minute in one pass, which also reduces host key skew.
    """
    resource = F.col("resource")
    status = F.col("status")
    conditions = {
        "requests": F.lit(True),
        "page_views": F.col("page").isNotNull(),
        "assets": http.is_asset(resource),
        "robots_txt": resource == "/robots.txt",
        "head_requests": F.col("method") == "HEAD",
        "with_login": F.col("auth_user") != http.ANONYMOUS,
        "not_modified": status == http.NOT_MODIFIED,
        "unauthorized": status == http.UNAUTHORIZED,
        "not_found": status == http.NOT_FOUND,
    }
    path, minute = F.col("path"), F.col("minute")
    partial_counts = (
        records.withColumns(
            {**conditions, "minute": clock.period_index(F.col("second"), clock.MINUTE)}
        )
        .groupingSets([[*keys, path], [*keys, minute]], *keys, path, minute)
        .agg(*(F.count_if(name).alias(name) for name in conditions))
    )
    requests_per_minute = F.when(minute.isNotNull(), F.col("requests")).otherwise(0)
    return partial_counts.groupBy(*keys).agg(
        *(
            measures.sum_where(path.isNotNull(), name).alias(name)
            for name in conditions
        ),
        F.count(path).alias("distinct_paths"),
        F.count(minute).alias("active_minutes"),
        F.max(requests_per_minute).alias("peak_per_minute"),
    )
