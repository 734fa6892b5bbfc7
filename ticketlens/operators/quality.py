"""Data-quality reports over the raw request feeds and their trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.dates import parse_double, parse_timestamp, whole_second_hours


def duplicate_report(feeds: dict[str, DataFrame], key: str = "unique_key", status: str = "status") -> DataFrame:
    """Per feed: rows, distinct keys, keys seen more than once, exact repeated rows,
    keys seen with more than one status (re-pulled after closing), and keys that
    also occur in another feed.

    Each measure comes from one grouped pass per feed; the cross-feed overlap is
    a join of the feeds' distinct keys.
    """
    names = sorted(feeds)
    key_sets = {n: feeds[n].select(key).distinct() for n in names}
    parts = []
    for n in names:
        df = feeds[n]
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.coalesce(F.col(status), F.lit("\u0000"))).alias("_st")
        )
        exact = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        others = [key_sets[o] for o in names if o != n]
        shared = None
        if others:
            other_keys = others[0]
            for o in others[1:]:
                other_keys = other_keys.union(o)
            shared = key_sets[n].join(other_keys.distinct(), key, "left_semi").count()
        stats = per_key.agg(
            F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
            F.count_if(F.col("_st") > 1).alias("status_changed_keys"),
        )
        repeated_rows = exact.select(F.sum(F.col("_n") - 1).cast("bigint")).scalar()
        parts.append(
            stats.select(
                F.lit(n).alias("feed"),
                F.col("rows").cast("bigint"),
                F.col("distinct_keys").cast("bigint"),
                F.col("repeated_keys").cast("bigint"),
                F.coalesce(repeated_rows, F.lit(0)).cast("bigint").alias("repeated_rows"),
                F.col("status_changed_keys").cast("bigint"),
                F.lit(shared if shared is not None else 0).cast("bigint").alias("shared_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_drift(
    df: DataFrame, label_col: str = "label_canonical", time_col: str = "created_date", top: int = 10
) -> DataFrame:
    """Monthly share of each of the ``top`` labels and its change against the previous month.

    Counts are per (month, label); shares divide by the month's total over all
    labels; the change is against the label's share in the previous calendar
    month (null in the first month, 0 share for months where it is absent).
    """
    rows = df.where(F.col(time_col).isNotNull()).withColumn("month", F.date_trunc("month", time_col))
    counts = rows.groupBy("month", label_col).agg(F.count(F.lit(1)).alias("requests"))
    totals = counts.groupBy("month").agg(F.sum("requests").alias("_total"))
    ranked = (
        counts.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.sum("requests").alias("_n"))
        .orderBy(F.desc("_n"), F.asc(label_col)).limit(top).select(label_col)
    )
    labels = ranked.agg(F.sort_array(F.collect_list(label_col))).scalar()
    grid = totals.select("month", "_total", F.explode(labels).alias(label_col))
    full = grid.join(counts, ["month", label_col], "left").withColumn("requests", F.coalesce("requests", F.lit(0)))
    share = F.col("requests") / F.col("_total")
    w = Window.partitionBy(label_col).orderBy("month")
    out = full.withColumn("share", share.cast("double"))
    prev_month = F.lag("month").over(w)
    prev_share = F.lag("share").over(w)
    change = F.when(prev_month == F.add_months(F.col("month"), -1), F.col("share") - prev_share).when(
        prev_month.isNotNull(), F.col("share")
    )
    return out.select(
        F.col("month").cast("date").alias("month"), label_col, F.col("requests").cast("bigint"), "share",
        change.alias("share_change"),
    )


def resolution_by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group: requests and the lower median of positive hours to close."""
    from ticketlens.operators.profile import lower_median, positive_hours

    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("requests"))
    med = lower_median(positive_hours(df), list(group_cols), "hours", "median_hours")
    cond = None
    for c in group_cols:
        part = counts[c].eqNullSafe(med[c])
        cond = part if cond is None else cond & part
    out = counts.join(med, cond, "left").select(*[counts[c] for c in group_cols], "requests", "median_hours")
    return out


def distrust_reasons(max_hours: float = 17520.0) -> Column:
    """Why an all-string request row can't be trusted; an empty array when it can.

    Names each date and coordinate that is there but can't be read, then
    ``closed_early`` (not after its creation) or ``closed_late`` (``max_hours`` or
    more after it). A missing value is no reason.
    """
    created, closed = parse_timestamp(F.col("created_date")), parse_timestamp(F.col("closed_date"))
    read = {
        "created_date": created,
        "closed_date": closed,
        "latitude": parse_double(F.col("latitude")),
        "longitude": parse_double(F.col("longitude")),
    }
    hours = whole_second_hours(created, closed)
    reasons = [F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name)) for name, value in read.items()]
    reasons += [F.when(hours <= 0, F.lit("closed_early")), F.when(hours >= max_hours, F.lit("closed_late"))]
    return F.array_compact(F.array(*reasons))


def open_backlog(requests: DataFrame, first_year: int = 2011, last_year: int = 2024) -> DataFrame:
    """Requests still open at the end of each month, per agency.

    Rows with the same key, creation time and agency are pulls of one request, closed
    at their latest closing time. Requests without a creation time, and those called
    closed without a closing time, are left out. Only the changes per month and agency
    are summed up, so no request is repeated for the months it stays open.
    """
    pulls = requests.where(F.col("created_date").isNotNull()).groupBy("unique_key", "created_date", "agency").agg(
        F.max("closed_date").alias("closed"), F.max(F.coalesce(F.col("status") == "Closed", F.lit(False))).alias("ended")
    )
    months = 12 * (last_year - first_year + 1)

    def month_number(time: str) -> Column:
        number = (F.year(time) - first_year) * 12 + F.month(time) - 1
        return F.least(F.greatest(number, F.lit(0)), F.lit(months))

    end = F.when(F.col("closed").isNull(), F.lit(months)).otherwise(month_number("closed"))
    spans = pulls.where(F.col("closed").isNotNull() | ~F.col("ended")).select(
        "agency", month_number("created_date").alias("start"), end.alias("end")
    )
    changes = spans.where("start < end").select(
        "agency", F.expr("inline(array(named_struct('at', start, 'n', 1), named_struct('at', end, 'n', -1)))")
    )
    by_agency = Window.partitionBy("agency").orderBy("at")
    levels = changes.groupBy("agency", "at").agg(F.sum("n").alias("n")).select(
        "agency", "at", F.sum("n").over(by_agency).alias("open_requests"), F.lead("at", 1, months).over(by_agency).alias("until")
    )
    each = levels.where("at < until and open_requests > 0").withColumn("month", F.explode(F.sequence("at", F.col("until") - 1)))
    first = F.make_date(F.lit(first_year), F.lit(1), F.lit(1))
    return each.select(F.add_months(first, F.col("month")).alias("month"), "agency", "open_requests")
