"""Claims, complaints and payments over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    unix_date,
    year,
)

from riskledger.functions.text import complaint_subject, is_rejected
from riskledger.operators.sequences import KeyedSequence
from riskledger.operators.skew import skew_join, union_by_name
from riskledger.sources.schemas import EVENT_KINDS, id_column
from riskledger.sources.scratch import materialize

FOLLOW_UP_DAYS = 30


def dated_events(**tables: DataFrame) -> DataFrame:
    """Union all dated events into ``policyid``, ``event_date``, ``kind`` and ``event_id`` rows.

    Accepts any of ``claims``, ``complaints`` and ``payments``.
    """
    return union_by_name(
        df.filter(col("datetime").isNotNull()).select(
            "policyid",
            col("datetime").alias("event_date"),
            lit(EVENT_KINDS[table_name]).alias("kind"),
            col(id_column(table_name)).alias("event_id"),
        )
        for table_name, df in tables.items()
    )


def build_timeline(events: DataFrame) -> DataFrame:
    """Deduplicate and number each policy's events in order, with details of the previous event."""
    events = events.filter(col("policyid").isNotNull())
    timeline = KeyedSequence(
        events, "policyid", ["event_date", "kind", "event_id"]
    ).scan(
        events,
        totals={
            "event_no": lit(1),
            "claims_so_far": (col("kind") == "claim").cast("int"),
        },
        previous={"previous_kind": "kind", "previous_date": "event_date"},
        merge_copies=True,
    )
    return timeline.select(
        "policyid",
        "event_no",
        "event_date",
        "kind",
        "event_id",
        "previous_kind",
        datediff("event_date", "previous_date").alias("gap_days"),
        "claims_so_far",
    )


def count_monthly(events: DataFrame) -> DataFrame:
    """Count events per kind and month, with a rolling 12-month total and year-over-year ratio.

    Months without events are zero-filled.
    """
    month = trunc("event_date", "month")
    volumes = events.groupBy("kind", month.alias("month_start")).agg(
        count("*").alias("event_count"),
        count_distinct("policyid").alias("policy_count"),
    )
    volumes = materialize(volumes, "volumes")
    months = sequence(
        F.min("month_start"), F.max("month_start"), expr("INTERVAL 1 MONTH")
    )
    calendar = (
        volumes.agg(months.alias("months"))
        .select(explode("months").alias("month_start"))
        .withColumn("kind", explode(lit(list(EVENT_KINDS.values()))))
    )
    month_window = Window.partitionBy("kind").orderBy("month_start")
    prior_year_count = lag("event_count", 12).over(month_window)
    return (
        calendar.join(volumes, ["kind", "month_start"], "left")
        .fillna(0)
        .withColumn(
            "rolling_year_count",
            F.sum("event_count").over(month_window.rowsBetween(-11, 0)),
        )
        .withColumn("year_ratio", try_divide("event_count", prior_year_count))
    )


def count_complaint_outcomes(complaints: DataFrame) -> DataFrame:
    """Return volume and rejection rate per subject and year. Rates exclude undecided complaints."""
    rejected = is_rejected(col("status"))
    decided_count = col("resolved_count") + col("rejected_count")
    return (
        complaints.filter(col("datetime").isNotNull())
        .groupBy(
            complaint_subject(col("description")).alias("subject"),
            year("datetime").alias("complaint_year"),
        )
        .agg(
            count("*").alias("complaint_count"),
            count_distinct("policyid").alias("policy_count"),
            count_if(~rejected).alias("resolved_count"),
            count_if(rejected).alias("rejected_count"),
        )
        .withColumn("rejection_rate", try_divide("rejected_count", decided_count))
    )


def follow_up_bucket(event_date: Column, within_days: int) -> Column:
    """Bucket dates so that any date up to ``within_days`` later is in the same or next bucket."""
    return floor(unix_date(event_date) / (within_days + 1))


def match_complaints(
    claims: DataFrame, complaints: DataFrame, within_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return distinct complaints filed up to ``within_days`` after a claim on the same policy.

    Both inputs come from ``dated_events``. A claim's interval runs from its date until
    ``within_days`` elapse or its id recurs, so no id counts twice. Claims with the same interval
    are aggregated and range-joined to distinct complaint dates. The join size is therefore bounded
    by the number of dates, however many events a policy has.
    """
    event_date = col("event_date")
    next_date = lead(event_date).over(
        Window.partitionBy("policyid", "event_id").orderBy(event_date)
    )
    end_date = least(date_add(event_date, within_days), date_sub(next_date, 1))
    start_bucket, end_bucket = (
        follow_up_bucket(col(bound), within_days) for bound in ("since", "until")
    )
    claim_intervals = (
        claims.select("policyid", "event_id", event_date)
        .distinct()
        .select("policyid", event_date.alias("since"), end_date.alias("until"))
        .groupBy("policyid", "since", "until")
        .count()
        .withColumn("period", explode(sequence(start_bucket, end_bucket)))
    )
    complaint_events = complaints.select(
        col("event_id").alias("compliantid"),
        "policyid",
        event_date.alias("complaint_date"),
    )
    matched_dates = (
        complaint_events.select("policyid", "complaint_date")
        .distinct()
        .withColumn("period", follow_up_bucket(col("complaint_date"), within_days))
        .join(claim_intervals, ["policyid", "period"])
        .filter(col("complaint_date").between(col("since"), col("until")))
        .groupBy("policyid", "complaint_date")
        .agg(
            F.sum("count").alias("claim_count"), F.max("since").alias("last_claim_date")
        )
    )
    matched = skew_join(complaint_events, matched_dates, ["policyid", "complaint_date"])
    return matched.select(
        *complaint_events.columns, "claim_count", "last_claim_date"
    ).distinct()
