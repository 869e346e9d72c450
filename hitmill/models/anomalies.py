"""Anomaly scores for each host's daily activity.

Every signal is expressed in standard deviations above the site baseline, so that signals are
comparable. The score is the maximum signal, and the reason is that signal's name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import clock
from hitmill.models.behaviour import count_behaviour
from hitmill.operators.parse import drop_undated
from hitmill.workspace import materialize

# Signals measured as a share of daily requests, mapped to the count column each is based on.
_SHARE_SIGNALS = {
    "scanning": "not_found",
    "password_guessing": "unauthorized",
    "scraping": "page_views",
}
# Requests from one client are correlated. Capping the effective sample size per day prevents a
# high-volume proxy from being flagged for small deviations in its shares.
_INDEPENDENT_REQUESTS = 50


def score_host_days(records: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return an anomaly `score` per host and day, with a `reason` if it is at least `threshold`.

    The reasons are `scanning` (mostly 404s), `password_guessing` (failed logins), `scraping` (page
    views without static assets, scored higher at high request rates), `rapid_fire` (high peak
    requests per minute) and `volume` (high request count). The last two are adjusted for the
    host's activity on other days.
    """
    host_days = materialize(count_behaviour(drop_undated(records), "host", "day"))
    requests = F.col("requests")
    trials = requests / (1 + (requests - 1) / _INDEPENDENT_REQUESTS)
    shares = {
        reason: F.col(count_col) / requests
        for reason, count_col in _SHARE_SIGNALS.items()
    }
    levels = {"rapid_fire": F.log("peak_per_minute"), "volume": F.log(requests)}
    log_page_rate = F.log1p(F.col("page_views") / F.col("active_minutes"))

    baseline = host_days.agg(
        *(
            _smoothed_rate(share, trials).alias(reason)
            for reason, share in shares.items()
        ),
        *(
            F.array(F.avg(x), F.stddev_pop(x)).alias(reason)
            for reason, x in levels.items()
        ),
        F.avg(log_page_rate).alias("pace"),
        F.stddev_pop(log_page_rate).alias("pace_deviation"),
    ).first()
    signals = {
        **{
            reason: _excess_share(x, trials, baseline[reason])
            for reason, x in shares.items()
        },
        **{reason: _excess_level(x, *baseline[reason]) for reason, x in levels.items()},
    }
    rate_zscore = F.try_divide(
        log_page_rate - F.lit(baseline.pace), F.lit(baseline.pace_deviation)
    )
    signals["scraping"] = F.greatest(
        signals["scraping"], (signals["scraping"] + rate_zscore) / 2**0.5
    )
    max_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("score"), F.lit(name).alias("reason"))
            for name in signals
        )
    )
    return host_days.withColumns(signals).select(
        "host",
        clock.iso_date(F.col("day")).alias("date"),
        "requests",
        *_SHARE_SIGNALS.values(),
        "peak_per_minute",
        max_signal["score"].alias("score"),
        F.when(max_signal["score"] >= threshold, max_signal["reason"]).alias("reason"),
    )


def _smoothed_rate(share: Column, trials: Column) -> Column:
    """Return the site-wide rate, Laplace-smoothed to stay strictly between 0 and 1."""
    return F.coalesce((F.sum(share * trials) + 1) / (F.sum(trials) + 2), F.lit(0.5))


def _excess_share(share: Column, trials: Column, rate: float) -> Column:
    """Return the square root of the binomial deviance if `share` exceeds `rate`, otherwise 0."""

    def deviance_term(observed: Column, expected: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    deviance = (
        2 * trials * (deviance_term(share, rate) + deviance_term(1 - share, 1 - rate))
    )
    return F.when((share > rate) & (deviance > 0), F.sqrt(deviance)).otherwise(0.0)


def _excess_level(
    level: Column, site_mean: float | None, site_stddev: float | None
) -> Column:
    """Return the z-score, floored at 0, against the mean of the host's other days and `site_mean`."""
    if not site_stddev:
        return F.lit(0.0)
    host_window = Window.partitionBy("host")
    baseline = (F.sum(level).over(host_window) - level + site_mean) / F.count("*").over(
        host_window
    )
    return F.greatest((level - baseline) / site_stddev, F.lit(0.0))
