"""Tests for model accuracy on holdout data and for model invariants."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    get,
    lit,
    make_date,
    translate,
    when,
    year,
)

from riskledger.models import (
    anomalies,
    costs,
    policy_years,
    rating,
    rejections,
    segments,
    topics,
)
from riskledger.operators.customers import claim_classes, count_holdings
from riskledger.plans.transactions import INVALID_PAYMENT_SQL
from riskledger.sources.tables import read_table, read_tables
from tests.support import create_df, collect_rows, fetch_sql_rows, write_tables

CLAIM_LABELS_SQL = """
SELECT DISTINCT policyid,
    EXISTS (FROM claims c WHERE c.policyid = p.policyid AND year(datetime) = 2024)
FROM policies p WHERE year(startdate) < 2024 AND year(startdate) + tenure > 2024
"""
MISSED_PAYMENT_LABELS_SQL = f"""
SELECT policyid, bool_or({INVALID_PAYMENT_SQL}) FROM payments
WHERE policyid IS NOT NULL AND year(datetime) = 2024 GROUP BY policyid
"""
REJECTION_LABELS_SQL = """
SELECT compliantid, description,
    CASE lower(trim(status, ' ')) WHEN 'rejected' THEN true WHEN 'resolved' THEN false END
FROM complaints WHERE year(datetime) >= 2023
"""
BILLED_AMOUNTS_SQL = """
SELECT claimid,
    (SELECT sum(billed_amount)::BIGINT FROM claim_items
        WHERE claimid = c.claimid AND billed_amount > 0)
FROM claims c GROUP BY claimid HAVING year(min(datetime)) >= 2024
"""
HOLDINGS_SQL = """
SELECT customerid, max(age) AS age, max(sizeoffamily) AS sizeoffamily,
    count(DISTINCT policyid) AS policies, count(DISTINCT claimid) AS claims,
    count(DISTINCT (policyid, claimid)) FILTER (claimid IS NOT NULL) AS claims_by_policy
FROM customers LEFT JOIN policies USING (customerid) LEFT JOIN claims USING (policyid)
GROUP BY customerid
"""

LABEL_SQL_BY_MODEL = {
    policy_years.claim_propensity_model: CLAIM_LABELS_SQL,
    policy_years.missed_payment_model: MISSED_PAYMENT_LABELS_SQL,
    rejections.complaint_rejection_model: REJECTION_LABELS_SQL,
}


def compute_roc_auc(scores_df, label_col):
    labelled_pdf = scores_df.toPandas().dropna(subset=label_col)
    is_positive = labelled_pdf[label_col].astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (labelled_pdf.score.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def assert_same_scores(expected_df, actual_df, key_col):
    expected = dict(collect_rows(expected_df, key_col, "score"))
    assert dict(collect_rows(actual_df, key_col, "score")) == pytest.approx(
        expected, abs=1e-7
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("model", LABEL_SQL_BY_MODEL)
def test_predicts_probability_for_every_holdout_row(spark, request, model, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = collect_rows(model(spark, data_dir))
    assert [row[:-1] for row in predictions] == fetch_sql_rows(
        LABEL_SQL_BY_MODEL[model], data_dir
    )
    assert all(0 <= row[-1] <= 1 for row in predictions)


def test_claim_propensity_model_is_accurate_without_target_leakage(
    spark, sample_dir, folder
):
    *base_dfs, claims_df = read_tables(
        spark, sample_dir, "customers", "policies", "claims"
    )
    result = policy_years.backtest_claim_propensity(
        *base_dfs, claims_df, 2024, f"{folder}/all"
    )
    metrics = result.quality.first()
    assert metrics.auc == pytest.approx(
        compute_roc_auc(result.scores, "claimed"), abs=1e-3
    )
    assert (
        metrics.auc >= 0.6 and 0.7 <= metrics.mean_score / metrics.outcome_share <= 1.3
    )

    train_df = claims_df.where(year("datetime") < 2024)
    train_only_result = policy_years.backtest_claim_propensity(
        *base_dfs, train_df, 2024, f"{folder}/blind"
    )
    assert_same_scores(result.scores, train_only_result.scores, "policyid")


def test_missed_payment_model_is_accurate_without_target_leakage(
    spark, sample_dir, folder
):
    *base_dfs, payments_df = read_tables(
        spark, sample_dir, "customers", "policies", "payments"
    )
    result = policy_years.backtest_missed_payments(
        *base_dfs, payments_df, 2024, f"{folder}/all"
    )
    metrics = result.quality.first()
    assert compute_roc_auc(result.scores, "missed") >= 0.62
    assert 0.7 <= metrics.mean_score / metrics.outcome_share <= 1.3

    unseen_df = payments_df.where("datetime IS NULL OR year(datetime) >= 2024")
    perturbed_df = payments_df.union(unseen_df.withColumn("status", lit("notreceived")))
    perturbed_result = policy_years.backtest_missed_payments(
        *base_dfs, perturbed_df, 2024, f"{folder}/blind"
    )
    assert_same_scores(result.scores, perturbed_result.scores, "policyid")


@pytest.mark.parametrize(
    "tables, least_area", [("sample_dir", 0.65), ("large_dir", 0.75)]
)
def test_rejection_model_meets_minimum_auc(spark, request, tables, least_area):
    scores_df = rejections.complaint_rejection_model(
        spark, request.getfixturevalue(tables)
    )
    assert compute_roc_auc(scores_df, "rejected") >= least_area


def test_rejection_scores_ignore_case_padding_and_holdout_labels(
    spark, sample_dir, folder
):
    complaints_df = read_table(spark, sample_dir, "complaints")
    is_holdout = year("datetime") >= 2023
    perturbed_text = concat(
        lit("  "), translate("description", "aeiou", "AEIOU"), lit(" ")
    )
    perturbed_df = complaints_df.withColumns(
        {
            "description": when(is_holdout, perturbed_text).otherwise(
                col("description")
            ),
            "status": when(is_holdout, "rejected").otherwise(col("status")),
        }
    )
    baseline_scores_df = rejections.backtest_rejections(
        complaints_df, 2023, f"{folder}/plain"
    ).scores
    perturbed_scores_df = rejections.backtest_rejections(
        perturbed_df, 2023, f"{folder}/other"
    ).scores
    expected = sorted(score for (score,) in collect_rows(baseline_scores_df, "score"))
    assert sorted(
        score for (score,) in collect_rows(perturbed_scores_df, "score")
    ) == pytest.approx(expected)


def test_saved_rejection_model_reproduces_holdout_scores(spark, awkward_dir, folder):
    holdout_df = rejections.complaint_rejection_model(
        spark, awkward_dir, model_dir=folder
    )
    rescored_df = rejections.score_complaints(holdout_df.select("description"), folder)
    assert_same_scores(holdout_df, rescored_df, "description")


def test_claim_cost_model_is_accurate_without_target_leakage(spark, sample_dir, folder):
    *base_dfs, items_df = read_tables(
        spark, sample_dir, "customers", "policies", "claims", "claim_items"
    )
    features_df = costs.build_reported_claim_features(*base_dfs)
    result = costs.backtest_costs(features_df, items_df, 2024, f"{folder}/all")
    log_costs_pdf = np.log(result.scores.drop("claimid").dropna().toPandas())
    log_mse = ((log_costs_pdf.predicted_cost - log_costs_pdf.billed_total) ** 2).mean()
    assert result.quality.first().log_error == pytest.approx(log_mse)
    assert log_mse <= 0.65 * log_costs_pdf.billed_total.var()

    train_df = items_df.join(result.scores, "claimid", "left_anti")
    rescored_df = costs.backtest_costs(
        features_df, train_df, 2024, f"{folder}/blind"
    ).scores
    expected = dict(collect_rows(result.scores, "claimid", "predicted_cost"))
    assert dict(
        collect_rows(rescored_df, "claimid", "predicted_cost")
    ) == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_predicts_cost_for_every_holdout_claim(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = collect_rows(costs.claim_cost_model(spark, data_dir))
    assert [row[:-1] for row in predictions] == fetch_sql_rows(
        BILLED_AMOUNTS_SQL, data_dir
    )
    assert all(0 < row[-1] < np.inf for row in predictions)


def test_rating_factors_reproduce_marginal_totals(spark, data_dir):
    cells_sql = f"""
    SELECT age // 10 * 10, sizeoffamily, sum(policies)::BIGINT, sum(claims_by_policy)::BIGINT
    FROM ({HOLDINGS_SQL}) WHERE age BETWEEN 10 AND 59 AND sizeoffamily BETWEEN 0 AND 7
    GROUP BY 1, 2 HAVING sum(policies) > 0
    """
    result_df = rating.claim_rate_balance(spark, data_dir)
    assert [row[:4] for row in collect_rows(result_df)] == fetch_sql_rows(
        cells_sql, data_dir
    )
    cells_pdf = result_df.toPandas()
    fitted_claims = (
        cells_pdf.policy_count * cells_pdf.age_factor * cells_pdf.family_factor
    )
    assert np.allclose(cells_pdf.expected_claims, fitted_claims)
    for group_col, factor_col in (
        ("age_band", "age_factor"),
        ("family_size", "family_factor"),
    ):
        groups = cells_pdf.groupby(group_col)
        assert (groups[factor_col].nunique() == 1).all() and (
            cells_pdf[factor_col] >= 0
        ).all()
        observed = pytest.approx(list(groups.claim_count.sum()), rel=1e-4, abs=0.01)
        assert list(groups.expected_claims.sum()) == observed


def test_rating_converges_when_one_factor_tends_to_zero():
    exposure = np.array([[5.0, 5], [5, 0]])
    claims = np.array([[0.0, 3], [4, 0]])
    row_factors, column_factors = rating.balance(exposure, claims)
    assert np.allclose(
        exposure * np.outer(row_factors, column_factors), claims, atol=0.01
    )


def test_segments_are_compact_and_match_nearest_centroids(spark, data_dir):
    result_df = segments.customer_segments(spark, data_dir)
    assert [row[:5] for row in collect_rows(result_df)] == [
        r[:5] for r in fetch_sql_rows(HOLDINGS_SQL, data_dir)
    ]
    customers_pdf = result_df.toPandas()
    assert set(customers_pdf.segment) == set(range(5))
    features_pdf = customers_pdf[list(segments.FEATURE_COLUMNS)].astype(float)
    features_pdf.iloc[:, 2:] = np.log1p(features_pdf.iloc[:, 2:])
    scaled_pdf = (
        (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    ).fillna(0)
    centroids = scaled_pdf.groupby(customers_pdf.segment).mean().to_numpy()
    sq_distances = ((scaled_pdf.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_pdf)), customers_pdf.segment
    ]
    assert assigned_sq_distances.sum() <= 0.58 * (scaled_pdf.to_numpy() ** 2).sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.93


def test_saved_segmentation_model_assigns_new_customers(spark, sample_dir, folder):
    holdings_df = count_holdings(
        *read_tables(spark, sample_dir, "customers", "policies", "claims")
    )
    segments.fit_segments(holdings_df, folder)
    assigned_df = segments.assign_segments(holdings_df, folder).select(
        *segments.FEATURE_COLUMNS, "segment"
    )
    examples = assigned_df.dropDuplicates(["segment"]).collect()
    new_customers_df = spark.createDataFrame(examples, assigned_df.schema).drop(
        "segment"
    )
    assert set(segments.assign_segments(new_customers_df, folder).collect()) == set(
        examples
    )


def test_topics_recover_complaint_subjects(spark, sample_dir):
    topics_pdf = topics.complaint_topics(spark, sample_dir).toPandas()
    assert (
        len(topics_pdf)
        == fetch_sql_rows("SELECT count(*) FROM complaints", sample_dir)[0][0]
    )
    non_blank_pdf = topics_pdf[topics_pdf.description.fillna("").str.strip() != ""]
    assert set(topics_pdf.drop(non_blank_pdf.index).topic) == {topics.NO_TOPIC}
    subjects = (
        non_blank_pdf.description.str.split(r"\.| - ", regex=True)
        .str[0]
        .str.strip()
        .str.lower()
    )
    top_subjects = {
        label: Counter(members).most_common(1)[0]
        for label, members in subjects.groupby(non_blank_pdf.topic_terms)
    }
    assert sum(count for _, count in top_subjects.values()) / len(non_blank_pdf) >= 0.8
    assert all(
        set(label.split()) & set(subject.split())
        for label, (subject, _) in top_subjects.items()
    )


def create_complaints_df(spark, num_rows, description):
    return spark.range(num_rows, numPartitions=2).select(
        "id", description.alias("description")
    )


def test_separates_topics_with_shared_prefix_and_detects_rare_topic(spark):
    subjects = [
        "late refund",
        "rude agent",
        "lost letter",
        "wrong name",
        "high fee",
        "slow repair",
    ]
    row_id = col("id").cast("int")
    common_text = format_string(
        "complaint about %s - case %d", get(lit(subjects), row_id % 6), row_id % 5000
    )
    text = when(row_id < 90, "agent forged signature").otherwise(common_text)
    topics_df = topics.discover_topics(create_complaints_df(spark, 60_090, text))
    pairs = collect_rows(
        topics_df.select(when(row_id >= 90, row_id % 6), "topic").distinct()
    )
    assert len(pairs) == 7 and {topic for _, topic in pairs} == set(range(7))


def test_rejection_model_learns_high_cardinality_subjects(spark, folder):
    subject_id = col("id") % 400
    complaints_df = create_complaints_df(
        spark, 16_000, format_string("about s%d", subject_id)
    ).select(
        col("id").cast("string").alias("compliantid"),
        "description",
        when(F.hash(subject_id) % 2 == 0, "rejected")
        .otherwise("resolved")
        .alias("status"),
        make_date(when(col("id") < 12_000, 2020).otherwise(2023), lit(1), lit(1)).alias(
            "datetime"
        ),
    )
    assert (
        rejections.backtest_rejections(complaints_df, 2023, folder).quality.first().auc
        > 0.99
    )


def test_overlapping_group_policy_claims_form_three_classes_and_count_once(spark):
    customer_ids = [str(i) for i in range(1000)]
    policy_a_claims = [(f"CLM-{i}", "A") for i in range(1100)]
    claims_df = create_df(
        spark, "claims", policy_a_claims + [(f"CLM-{i}", "B") for i in range(900, 2000)]
    )
    policies_df = create_df(
        spark,
        "policies",
        [
            (policy_id, customer_id)
            for customer_id in customer_ids
            for policy_id in "AB"
        ],
    )
    classes = collect_rows(claim_classes(claims_df), "policyid", "ids")
    assert classes == [("A", 200), ("A", 900), ("B", 200), ("B", 900)]
    holdings_df = count_holdings(
        create_df(spark, "customers", list(zip(customer_ids))), policies_df, claims_df
    )
    assert (
        collect_rows(holdings_df, "policy_count", "claim_count") == [(2, 2000)] * 1000
    )


def test_injected_fraud_ranks_above_data_quality_issues(spark, folder):
    rng = random.Random(5)
    start_date = date(2020, 1, 1)
    ids = [str(i) for i in range(200)]

    def make_normal_claim(policy_id):
        claim_date = start_date + timedelta(rng.randrange(90, 1500))
        return (
            f"CLM-{policy_id}",
            policy_id,
            "",
            claim_date,
            rng.choice(["THEFT", "ACCIDENT"]),
            "Yes",
        )

    injected_claims = [
        ("fraud", "0", "", start_date + timedelta(3), "THEFT", "No"),
        ("careless", "1", "", start_date + timedelta(400), "THEFT", "No"),
        ("undated", "2", "", None, "THEFT", "Yes"),
        ("no_policy", "404", "", start_date + timedelta(400), "THEFT", "Yes"),
        ("unreadable_code", "3", "", start_date + timedelta(1700), "?", None),
    ]
    write_tables(
        folder,
        customers=[{"customerid": key, "age": 40} for key in ids],
        policies=[(key, key, 3000, 300000, 5, start_date) for key in ids],
        payments=[(f"PAY-{key}", key, "", "received", start_date) for key in ids],
        claims=[*injected_claims, *map(make_normal_claim, ids[2:])],
    )
    ranked_df = anomalies.claim_anomaly_scores(spark, folder).sort("anomaly_rank")
    first, second, *rest = ranked_df.collect()
    assert (first.claimid, first.main_reason) == (
        "fraud",
        "days since policy start: under 14",
    )
    assert (second.claimid, second.main_reason) == (
        "careless",
        "type and police report: theft, no",
    )
    assert len(rest) == 201 and max(row.anomaly_score for row in rest) < 2
    invalid_rows = [row for row in rest if row.data_faults]
    assert len(invalid_rows) == 3 and all(
        row.data_faults == [row.claimid] for row in invalid_rows
    )


def test_data_quality_issues_do_not_dominate_top_anomalies(spark, sample_dir):
    top_rows = (
        anomalies.claim_anomaly_scores(spark, sample_dir).sort("anomaly_rank").take(100)
    )
    assert (
        sum(
            not {"undated", "no_policy"}.isdisjoint(row.data_faults) for row in top_rows
        )
        <= 2
    )


def test_every_claim_row_is_ranked_by_anomaly_score(spark, awkward_dir):
    result_df = anomalies.claim_anomaly_scores(spark, awkward_dir)
    expected = fetch_sql_rows(
        "SELECT claimid, policyid, datetime FROM claims", awkward_dir
    )
    assert collect_rows(result_df, "claimid", "policyid", "claim_date") == expected
    ranked_pdf = result_df.toPandas()
    assert (
        ranked_pdf.anomaly_rank
        == ranked_pdf.anomaly_score.rank(method="min", ascending=False)
    ).all()


@pytest.mark.parametrize(
    "model",
    [
        rating.claim_rate_balance,
        segments.customer_segments,
        topics.complaint_topics,
        anomalies.claim_anomaly_scores,
    ],
)
def test_model_handles_empty_and_minimal_input(spark, empty_dir, folder, model):
    assert model(spark, empty_dir).isEmpty()
    write_tables(
        folder,
        customers=[{"customerid": "1", "age": 30, "sizeoffamily": 2}],
        policies=[("P1", "1")],
        claims=[("CLM-1", "P1")],
        complaints=[("COM-1", "P1", "", "late refund")] * 2,
        payments=[],
    )
    assert not model(spark, folder).isEmpty()
