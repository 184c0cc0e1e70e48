"""Score policy claim risk from projected insured value and payment status.

A policy's terms determine two possible scores per year, ``fair_risk`` and ``unfair_risk``, and its
payment status selects one of them. The terms are therefore reduced to those two scores before any
join, and a payment stream can update the score without reading the terms.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_subtract,
    when,
    year,
    zeroifnull,
)

from riskledger.functions.payments import UNFAIR, is_invalid_payment, is_unfair
from riskledger.functions.payoff import (
    HIGH_RISK,
    LOW_RISK,
    raise_on_overflow,
    risk_score,
    try_amount_after,
)
from riskledger.operators.sequences import preaggregate_hot_keys
from riskledger.operators.skew import replicate_rows, skew_join, union_by_name
from riskledger.operators.transactions import (
    LINK_KEY,
    TRANSACTION_FIGURES,
    count_links,
    event_count_aggregates,
    union_event_flags,
    classify_payments,
    transaction_figures,
    with_known_holder,
)
from riskledger.rules import RiskRules
from riskledger.sources.tables import Book

TERM_COLUMNS = ("avgclaimamount", "tenure", "start_year")


def with_start_year(policies: DataFrame) -> DataFrame:
    return policies.withColumn("start_year", year("startdate"))


def is_scorable() -> Column:
    has_amount, has_tenure, has_start_year = (
        col(name).isNotNull() for name in TERM_COLUMNS
    )
    return has_amount & has_tenure & has_start_year


def scheduled_amount(policy_year: Column, growth_rate: float) -> Column:
    """Return the projected value for a policy year.

    The value is 0 outside the policy term, and null if any of ``TERM_COLUMNS`` is null.
    """
    amount = raise_on_overflow(
        try_amount_after(col("avgclaimamount"), policy_year, growth_rate)
    )
    return when(
        is_scorable(), when(policy_year.between(1, col("tenure")), amount).otherwise(0)
    )


def with_outlook(
    terms: DataFrame, rules: RiskRules, years: Column | None = None
) -> DataFrame:
    """Add ``year``, ``current_amount``, ``matured_amount``, ``fair_risk`` and ``unfair_risk``.

    Amounts and scores are null if any of ``TERM_COLUMNS`` is null. Amounts outside the schedule
    are 0, so a policy with a positive value is low risk before its first year and after its last.
    An amount that overflows 64 bits fails the job.

    Args:
        years: Array of years to score, exploded to one row per year. Defaults to the as-of year.
    """
    policy_year = try_subtract("year", "start_year")
    current = col("current_amount")
    matured = col("matured_amount")
    return (
        terms.withColumn(
            "matured_amount", scheduled_amount(col("tenure"), rules.growth_rate)
        )
        .withColumn(
            "year", explode(lit([rules.as_of_year]) if years is None else years)
        )
        .withColumn("current_amount", scheduled_amount(policy_year, rules.growth_rate))
        .select(
            "*",
            risk_score(current, matured, rules.fair_rate).alias("fair_risk"),
            risk_score(current, matured, rules.unfair_rate).alias("unfair_risk"),
        )
    )


def choose_risk(unfair_flag: Column) -> Column:
    """Select ``unfair_risk`` or ``fair_risk`` as ``risk``, treating a null flag as fair."""
    return (
        when(unfair_flag, col("unfair_risk")).otherwise(col("fair_risk")).alias("risk")
    )


def score_transactions(
    terms: DataFrame, transactions: DataFrame, rules: RiskRules
) -> DataFrame:
    """The customer policies: every policy row with each of its transactions, and its risk.

    A policy without a transaction stays, with null figures, and is scored as fair.
    """
    outlook = with_outlook(terms, rules).select("policyid", "fair_risk", "unfair_risk")
    return skew_join(outlook, transactions, "policyid", "left").select(
        *LINK_KEY, *TRANSACTION_FIGURES, choose_risk(col("payment_status") == UNFAIR)
    )


def score_book(book: Book, rules: RiskRules) -> DataFrame:
    """``score_transactions`` of ``build_transactions``, without making the transactions first.

    A policy's rows are counted by their scores in the same shuffle as its events, and repeated
    rows are written out only at the end. The join needs no splitting: a policy with n links gives
    at least n * n rows, and those are made by many tasks.
    """
    outlook = with_outlook(with_start_year(book.policies), rules)
    scores = outlook.select("policyid", "year", "fair_risk", "unfair_risk")
    policy_counts = (
        union_by_name([scores, union_event_flags(*book.events)])
        .groupBy("policyid")
        .agg(
            *event_count_aggregates(),
            count("year").alias("rows"),
            count("fair_risk").alias("scored"),
            count_if(col("fair_risk") == LOW_RISK).alias("low_if_fair"),
            count_if(col("unfair_risk") == LOW_RISK).alias("low_if_unfair"),
        )
        .filter(col("rows") > 0)
    )
    joined = policy_counts.join(
        count_links(book.customers, book.policies), "policyid", "left"
    )
    has_link = col("link_count").isNotNull()
    figures = zip(TRANSACTION_FIGURES, transaction_figures(rules.payment_threshold))
    unfair_flag = col("payment_status") == UNFAIR
    low_risk_count = when(unfair_flag, col("low_if_unfair")).otherwise(
        col("low_if_fair")
    )
    counts_by_risk = {
        LOW_RISK: low_risk_count,
        HIGH_RISK: col("scored") - low_risk_count,
        None: col("rows") - col("scored"),
    }
    risk_structs = [
        struct(
            lit(risk).cast("int").alias("risk"),
            (row_count * coalesce("link_count", lit(1))).alias("times"),
        )
        for risk, row_count in counts_by_risk.items()
    ]
    distinct_rows = (
        joined.withColumns({name: when(has_link, figure) for name, figure in figures})
        .select(*LINK_KEY, *TRANSACTION_FIGURES, inline(array(*risk_structs)))
        .filter(col("times") > 0)
    )
    return replicate_rows(distinct_rows, "times")


def get_linked_policy_ids(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the distinct policy ids with a known holder. Only their payments affect scoring."""
    holders = customers.select("customerid").distinct()
    linked_policies = skew_join(
        policies.select(*LINK_KEY), holders, "customerid", "left_semi"
    )
    return linked_policies.select("policyid").distinct()


def _get_unfair_policy_ids(payments: DataFrame, rules: RiskRules) -> DataFrame:
    classified = classify_payments(payments, rules.payment_threshold)
    return classified.filter(col("payment_status") == UNFAIR).select("policyid")


def _score(policies: DataFrame, unfair_ids: DataFrame, rules: RiskRules) -> DataFrame:
    flags = unfair_ids.withColumn("unfair", lit(True))
    flagged = skew_join(with_start_year(policies), flags, "policyid", "left")
    outlook = with_outlook(flagged.fillna(False, "unfair"), rules)
    return outlook.select("*", choose_risk(col("unfair")))


def score_policies(
    customers: DataFrame, policies: DataFrame, payments: DataFrame, rules: RiskRules
) -> DataFrame:
    """Add ``start_year``, the outlook, the ``unfair`` flag and ``risk`` to every policy row."""
    unfair_ids = _get_unfair_policy_ids(payments, rules).join(
        get_linked_policy_ids(customers, policies), "policyid"
    )
    return _score(policies, unfair_ids, rules)


def score_held_policies(
    holders: DataFrame, policies: DataFrame, payments: DataFrame, rules: RiskRules
) -> DataFrame:
    """Join policies to their known holders and score them as in ``score_policies``.

    ``holders`` must have one row per customer.
    """
    linked_policies = skew_join(policies, holders, "customerid")
    return _score(linked_policies, _get_unfair_policy_ids(payments, rules), rules)


def _aggregate_min_outlook(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Return the minimum scores per policy. Policies without a known holder always score as fair."""
    min_fair = F.min("fair_risk")
    min_unfair = F.min("unfair_risk")
    return scored.groupBy("policyid", *group_cols).agg(
        min_fair.alias("fair_risk"),
        when(bool_or("known_holder"), min_unfair)
        .otherwise(min_fair)
        .alias("unfair_risk"),
    )


def compute_policy_outlooks(
    customers: DataFrame, policies: DataFrame, rules: RiskRules
) -> DataFrame:
    """Return one row per policy id with its risk under fair and unfair payment status."""
    terms = with_known_holder(with_start_year(policies), customers)
    return _aggregate_min_outlook(with_outlook(terms, rules))


def policy_risks(
    customers: DataFrame, policies: DataFrame, payments: DataFrame, rules: RiskRules
) -> DataFrame:
    """Return one ``risk`` per policy id: high if any row is high risk, null if none is scorable."""
    flags = _get_unfair_policy_ids(payments, rules).withColumn("unfair", lit(True))
    flagged = compute_policy_outlooks(customers, policies, rules).join(
        flags, "policyid", "left"
    )
    return flagged.select("policyid", choose_risk(col("unfair")))


def payments_so_far(
    payments: DataFrame,
    as_of_rows: DataFrame,
    period: Column,
    *agg_exprs: Column,
    every_period: bool = False,
) -> DataFrame:
    """Add cumulative payment counts to ``as_of_rows``, up to and including each row's period.

    Rows with a null ``policyid`` or ``period`` are dropped.

    Payments for hot keys are pre-aggregated, so the running total sees one payment row per calendar
    period. Their ``as_of_rows`` must be similarly bounded: aggregate them beforehand or pass
    ``agg_exprs``. Other policies rarely have two payments on the same day, so their payments are
    shuffled only once.

    Args:
        period: Expression for a payment's period, such as its date or year.
        agg_exprs: Aggregates that reduce ``as_of_rows`` to one row per policy and period.
        every_period: Pre-aggregate payments for all policies, and also return a row for each period
            with payments, with nulls in the other ``as_of_rows`` columns.
    """
    key_cols = ["policyid", "period"]
    count_cols = ["payments", "invalid"]
    has_key = col("policyid").isNotNull() & col("period").isNotNull()
    dated_payments = payments.select(
        "policyid",
        period.alias("period"),
        lit(1).alias("payments"),
        is_invalid_payment(col("status")).cast("int").alias("invalid"),
    ).filter(has_key)
    if every_period:
        counts = dated_payments.groupBy(*key_cols).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
    else:
        counts = preaggregate_hot_keys(
            dated_payments, "policyid", count_cols, dated_payments
        )
    as_of_rows = as_of_rows.filter(has_key)
    if agg_exprs:
        as_of_rows = as_of_rows.groupBy(*key_cols).agg(*agg_exprs)
    running_totals = union_by_name([counts, as_of_rows]).withColumns(
        {
            f"{name}_so_far": zeroifnull(F.sum(name).over(_policy_period_window()))
            for name in count_cols
        }
    )
    result = (
        running_totals
        if every_period
        else running_totals.filter(col("payments").isNull())
    )
    return result.drop(*count_cols)


def _policy_period_window() -> WindowSpec:
    """Return a per-policy window ordered by period; its frame includes all current-period rows."""
    return Window.partitionBy("policyid").orderBy("period")


def _running_risk(rules: RiskRules) -> Column:
    total = col("payments_so_far")
    invalid = col("invalid_so_far")
    return choose_risk(is_unfair(total, invalid, rules.payment_threshold))


def score_claims_when_filed(
    customers: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    rules: RiskRules,
) -> DataFrame:
    """Score each dated claim for its filing year, using payment counts as of the claim date."""
    dated_claims = claims.select(
        "claimid", "policyid", col("datetime").alias("period")
    ).dropna(subset=["policyid", "period"])
    years = dated_claims.select(
        "policyid", year("period").alias("claim_year")
    ).distinct()
    terms = skew_join(
        with_known_holder(with_start_year(policies), customers), years, "policyid"
    )
    outlooks = _aggregate_min_outlook(
        with_outlook(terms, rules, array("claim_year")), "year"
    )
    daily_snapshots = (
        payments_so_far(
            payments, dated_claims.drop("claimid").distinct(), col("datetime")
        )
        .withColumn("year", year("period"))
        .join(outlooks, ["policyid", "year"], "left")
    )
    return skew_join(dated_claims, daily_snapshots, ["policyid", "period"]).select(
        "claimid",
        "policyid",
        col("period").alias("claim_date"),
        "payments_so_far",
        "invalid_so_far",
        _running_risk(rules),
    )


def _find_outlook_changes(terms: DataFrame, rules: RiskRules) -> DataFrame:
    """Return the years, as ``period``, in which a policy row starts or either score changes.

    ``high_if_fair`` and ``high_if_unfair`` are deltas: 1 when the score becomes high, -1 when it
    becomes low, and 0 otherwise. Scores are constant from the first year after the term ends.
    """
    started_terms = terms.filter(
        is_scorable() & (col("start_year") <= rules.as_of_year)
    )
    post_term_year = col("start_year") + greatest("tenure", lit(0)).cast("long") + 1
    years = sequence(
        "start_year", least(post_term_year, lit(rules.as_of_year)).cast("int")
    )
    previous_amount = scheduled_amount(
        col("year") - col("start_year") - 1, rules.growth_rate
    )

    def compute_delta(risk_col: str, rate: float) -> Column:
        previous_risk = risk_score(col("amount_before"), col("matured_amount"), rate)
        return (col(risk_col) == HIGH_RISK).cast("int") - (
            previous_risk == HIGH_RISK
        ).cast("int")

    fair_delta = compute_delta("fair_risk", rules.fair_rate)
    unfair_delta = compute_delta("unfair_risk", rules.unfair_rate)
    changes = (
        with_outlook(started_terms, rules, years)
        .withColumn("amount_before", previous_amount)
        .filter(
            (col("year") == col("start_year")) | (fair_delta != 0) | (unfair_delta != 0)
        )
        .select(
            "policyid",
            col("year").alias("period"),
            fair_delta.alias("high_if_fair"),
            unfair_delta.alias("high_if_unfair"),
        )
    )
    return preaggregate_hot_keys(
        changes, "policyid", ["high_if_fair", "high_if_unfair"], started_terms
    )


def _get_initial_states(
    terms: DataFrame, customers: DataFrame, rules: RiskRules
) -> DataFrame:
    """Return initial states for policies that start high risk or are not ``linked`` to a holder.

    Each policy has one row, with its first year as ``period``. No term is active yet in that year,
    so only rows without a positive maturity value are high risk, regardless of payment status.
    """
    matured = try_amount_after(col("avgclaimamount"), col("tenure"), rules.growth_rate)
    flagged_terms = terms.select(
        *LINK_KEY,
        when(is_scorable(), col("start_year")).alias("first"),
        when(is_scorable(), (col("tenure") < 1) | (matured <= 0)).alias("worthless"),
    )
    # A 64-bit overflow leaves "worthless" null, which fails the job if the policy has started.
    no_overflow = bool_and(col("first").isNull() | col("worthless").isNotNull())
    high_risk_count = raise_on_overflow(when(no_overflow, count_if("worthless")))
    return (
        with_known_holder(flagged_terms, customers)
        .groupBy("policyid")
        .agg(
            F.min("first").alias("period"),
            bool_or("known_holder").alias("linked"),
            when(F.min("first") <= rules.as_of_year, high_risk_count).alias(
                "high_if_fair"
            ),
        )
        .filter((col("high_if_fair") > 0) | ~col("linked"))
        .withColumn("high_if_unfair", col("high_if_fair"))
    )


def backfill_risk(
    customers: DataFrame, policies: DataFrame, payments: DataFrame, rules: RiskRules
) -> DataFrame:
    """Return each policy's intervals of constant risk, from its start to the as-of year.

    Each year is scored using payments up to year end, and is high risk if any of the policy's rows
    is. Risk can only change in years with payments or a change in a row's scores, so only those
    years are shuffled, and running totals track the number of high-risk rows.
    """
    terms = with_start_year(policies).filter(col("policyid").isNotNull())
    deltas = union_by_name(
        [
            _find_outlook_changes(terms, rules),
            _get_initial_states(terms, customers, rules),
        ]
    )
    policy_window = _policy_period_window()

    def accumulate_risk(delta_col: str) -> Column:
        high_risk_count = F.sum(delta_col).over(policy_window)
        return when(high_risk_count > 0, HIGH_RISK).when(high_risk_count == 0, LOW_RISK)

    outlook_exprs = {
        "fair_risk": accumulate_risk("high_if_fair"),
        "unfair_risk": accumulate_risk("high_if_unfair"),
        "linked": coalesce(bool_and("linked").over(policy_window), lit(True)),
    }
    yearly_risk = (
        payments_so_far(payments, deltas, year("datetime"), every_period=True)
        .withColumns(outlook_exprs)
        .filter(col("fair_risk").isNotNull() & (col("period") <= rules.as_of_year))
        .withColumn("unfair_risk", choose_risk(col("linked")))
        .select("policyid", "period", _running_risk(rules))
    )
    changes = yearly_risk.withColumn("before", lag("risk").over(policy_window)).filter(
        ~col("before").eqNullSafe(col("risk"))
    )
    return changes.select(
        "policyid",
        col("period").alias("from_year"),
        (lead("period", default=rules.as_of_year + 1).over(policy_window) - 1).alias(
            "to_year"
        ),
        "risk",
    )
