"""Test billing, provider and payable amount logic against hand-calculated results."""

import random
import re
from datetime import date
from unittest import mock

import pytest

from riskledger.cli import main
from riskledger.jobs.billing import run_adjudication, run_overpayment_review
from riskledger.operators.providers import find_shared_claimants, mine_bundles
from riskledger.plans.billing import (
    SHARED_CLAIMANTS_SQL,
    loss_ratio_by_cohort,
    provider_peer_comparison,
    provider_shared_claimants,
)
from riskledger.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
    write_tables,
)

DAY = date(2021, 5, 1)


@pytest.fixture(scope="module")
def billed_dir(tmp_path_factory):
    """Write test data: garage 1 has 12 repairs (median price 100), garage 2 too few for a median."""
    baseline_items = [(n, "elsewhere", 1, "REP-1", DAY, 1, 100, 100) for n in range(10)]
    return write_tables(
        tmp_path_factory.mktemp("billed"),
        providers=[(1, "", "garage"), (2, "", " Garage "), (3, "", "clinic")],
        policies=[("P", "C", 1461, 400, 2, date(2020, 1, 1))],
        claims=[
            ("first", "P", "", DAY),
            ("first", "P", "", date(2023, 1, 1)),
            ("second", "P", "", DAY),
            ("lapsed", "P", "", date(2022, 1, 1)),
        ],
        claim_items=[
            *baseline_items,
            (10, "first", 1, "REP-1", DAY, 2, 300, 300),
            (11, "second", 1, " rep-1", DAY, 2, 300, None),
            (12, "second", 2, "REP-1", DAY, 3, 451, 400),
            (13, "lapsed", 3, "MED-1", DAY, 1, 70, 70),
            (14, "first", 1, "REP-1", DAY, 0, 50, -10),
        ],
    )


def test_review_flags_only_items_above_overbilling_threshold(spark, billed_dir, folder):
    review_df = run_overpayment_review(spark, billed_dir, f"{folder}/out")
    assert collect_rows(review_df) == [("second", 751, 1, 151, 12, 100)]
    assert collect_rows(
        spark.read.parquet(f"{folder}/out/overbilled_items"), "item_id", "usual_amount"
    ) == [(12, 300)]
    assert collect_rows(
        spark.read.parquet(f"{folder}/out/set_aside"), "item_id", "reject_reason"
    ) == [
        (13, "too_few_peers"),
        (14, "no_positive_units"),
    ]
    main(
        [
            "review-overpayments",
            billed_dir,
            f"{folder}/strict",
            "--overbilling-factor",
            "1.2",
        ]
    )
    assert collect_rows(
        spark.read.parquet(f"{folder}/strict/claims"), "excess_billed"
    ) == [(100,), (251,)]


def test_claims_share_annual_coverage_limit(spark, billed_dir, folder):
    assert collect_rows(run_adjudication(spark, billed_dir, f"{folder}/out")) == [
        ("first", "P", DAY, "covered", 300, 0, 300, 300),
        ("lapsed", "P", date(2022, 1, 1), "expired", 70, 0, 0, 0),
        ("second", "P", DAY, "covered", 751, 1, 300, 200),
    ]
    adjusted_df, quarantine_df = (
        spark.read.parquet(f"{folder}/out/{name}")
        for name in ("adjusted_items", "quarantine")
    )
    assert collect_rows(adjusted_df, "item_id", "adjustment") == [
        (11, "duplicate"),
        (12, "overbilled"),
    ]
    assert collect_rows(quarantine_df.groupBy("reject_reason").count()) == [
        ("no_positive_units", 1),
        ("unknown_claim", 10),
    ]


def test_earned_premium_includes_leap_day(spark, billed_dir):
    assert collect_rows(loss_ratio_by_cohort(spark, billed_dir)) == [
        pytest.approx((2020, 2020, 366 / 365.25, 1464, 0, 0, 0)),
        pytest.approx((2020, 2021, 365 / 365.25, 1460, 2, 690, 690 / 1460)),
    ]


def test_provider_is_excluded_from_its_own_peer_group(spark, billed_dir):
    assert collect_rows(provider_peer_comparison(spark, billed_dir)) == [
        (1, "garage", 12, 1600, pytest.approx(1600 / (14 * 451 / 3)), 1.0),
        (2, "garage", 1, 451, pytest.approx(451 / (3 * 1600 / 14)), 1.0),
        (3, "clinic", 1, 70, None, 0.0),
    ]


def test_customer_shared_by_all_providers_is_counted_without_pair_explosion(spark):
    hot_key_rows = [(provider, "fleet") for provider in range(20_000)]
    exclusive_rows = [
        (provider, f"{provider}-{n}") for provider in range(20_000) for n in range(2)
    ]
    shared_rows = [(provider, name) for provider in (1, 2, 3) for name in ("x", "y")]
    extra_rows = [(3, f"more-{n}") for n in range(23)] + [(2, "one more")]
    claimants_df = spark.createDataFrame(
        hot_key_rows + exclusive_rows + shared_rows + extra_rows,
        "provider_id BIGINT, customerid STRING",
    )
    assert collect_rows(find_shared_claimants(claimants_df)) == [
        (1, 2, 5, 6, 3, 3 / 8),
        (1, 3, 5, 28, 3, 0.1),
    ]


@pytest.mark.parametrize("few_visits", [0, 32])
def test_size_filter_prunes_provider_pairs_before_claimant_lookup(
    spark, capsys, monkeypatch, few_visits
):
    monkeypatch.setattr("riskledger.operators.providers.FEW_VISITS", few_visits)
    large_provider_rows = [(0, f"{n:04d}") for n in range(2000)]
    small_provider_rows = [(1 + n // 10, f"{n:04d}") for n in range(1800)]
    threshold_rows = [(500, f"{n:04d}") for n in range(1800, 2000)]
    fleet_rows = [
        (n, f"fleet-{(n + step) % 180}") for n in range(1, 181) for step in (0, 1, 3)
    ]
    claimants_df = spark.createDataFrame(
        large_provider_rows + small_provider_rows + threshold_rows + fleet_rows,
        "provider_id BIGINT, customerid STRING",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = find_shared_claimants(claimants_df)
        assert pairs_df.collect() == [(0, 500, 2000, 200, 200, 0.1)]
        pairs_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 2 * claimants_df.count()


def test_customers_with_few_providers_skip_second_lookup(spark, capsys):
    incidental_rows = [
        (n, f"{a}-{b}") for a in range(30) for b in range(a) for n in (a, b)
    ]
    shared_rows = [(n, f"steered-{name}") for n in (1, 2) for name in range(10)]
    claimants_df = spark.createDataFrame(
        incidental_rows + shared_rows, "provider_id BIGINT, customerid STRING"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = find_shared_claimants(claimants_df)
        assert pairs_df.collect() == [(1, 2, 39, 39, 11, 11 / 67)]
        pairs_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < claimants_df.count() / 10


def test_pair_grouping_keys_exclude_claimant_counts(spark):
    rows = [(provider, name) for provider in (1, 2) for name in "xyz"]
    claimants_df = spark.createDataFrame(rows, "provider_id BIGINT, customerid STRING")
    with mock.patch(
        "riskledger.operators.providers.materialize", wraps=materialize
    ) as materialize_spy:
        assert collect_rows(find_shared_claimants(claimants_df)) == [
            (1, 2, 3, 3, 3, 1.0)
        ]
    plans = "".join(
        get_physical_plan(call.args[0]) for call in materialize_spy.call_args_list
    )
    grouping_keys = re.findall(r"keys=\[(provider_a[^\]]*)", plans)
    assert grouping_keys and not any("claimants" in key for key in grouping_keys)


@pytest.mark.parametrize("few_visits", [1, 32])
def test_pairs_match_sql_on_edge_case_rows_regardless_of_frequency_threshold(
    spark, folder, monkeypatch, few_visits
):
    """Use synthetic bills for customers with 1 to 70 providers, plus null IDs and duplicates."""
    monkeypatch.setattr("riskledger.operators.providers.FEW_VISITS", few_visits)
    rng = random.Random(1)
    provider_counts = [70, 60, 50, 40, 40, 33, 32] + [
        rng.randint(1, 6) for _ in range(500)
    ]
    bills = [
        (str(claim), provider)
        for claim, count in enumerate(provider_counts)
        for provider in rng.sample(range(max(count, rng.choice([15, 40, 80]))), count)
    ]
    bills += bills[::7] + [(None, 1), ("1", None), ("unknown", 1), ("", 1), ("", 2)]
    key_pairs = [(str(n), str(n)) for n in range(len(provider_counts))]
    key_pairs += key_pairs[::5] + [("8", None), ("9", "10"), ("", "")]
    items = [(item_id, *bill) for item_id, bill in enumerate(bills)]
    write_tables(folder, claim_items=items, claims=key_pairs, policies=key_pairs)
    assert_matches_sql(
        provider_shared_claimants(spark, folder), SHARED_CLAIMANTS_SQL, folder
    )


def test_mined_bundles_include_subsets(spark):
    baskets = [["a", "B ", "C", "C"]] * 2 + [["A", "B"], ["A", "D"], ["E"], [" "]]
    items = [
        (0, str(claim), 1, code)
        for claim, codes in enumerate(baskets)
        for code in codes
    ]
    bundles = mine_bundles(
        create_df(spark, "claim_items", items), min_claims=2
    ).collect()
    assert {"".join(row.procedures): row[1:] for row in bundles} == {
        "AB": pytest.approx((3, 5 / 4)),
        "AC": pytest.approx((2, 5 / 4)),
        "BC": pytest.approx((2, 5 / 3)),
        "ABC": pytest.approx((2, 25 / 12)),
    }
