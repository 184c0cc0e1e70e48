"""Tests for synthetic data generation: field rules, distributions, and output files."""

import calendar
import json
import math
import re
from collections import Counter
from itertools import product
from pathlib import Path

import pytest

from riskledger.jobs.generate import generate_datasets_job, run_generate
from riskledger.operators import synthesis
from riskledger.operators.synthesis import create_literal_list
from riskledger.plans import synthetic
from riskledger.sources.descriptions import (
    Dataset,
    DescriptionError,
    FieldRule,
    read_description,
)
from riskledger.sources.standard_book import SAMPLE_DOMAINS, SAMPLE_NAMES, STANDARD_BOOK
from tests.support import header, collect_rows, fetch_sql_rows

DATE_PATTERN = r"20(1[5-9]|2[0-4])-\d\d-\d\d"


def count_stored_rows(table, data_dir):
    return fetch_sql_rows(f"SELECT count(*) FROM {table}", data_dir)[0][0]


def listed(list_name, data_dir):
    sql = f"""
    SELECT list(trim(line, ' ') ORDER BY line_id) FROM lookup_lines WHERE list_name = '{list_name}'
    """
    return fetch_sql_rows(sql, data_dir)[0][0]


def collect_sorted_by_number(df):
    rows_by_number = {int(re.sub(r"\D", "", row[0])): row for row in df.collect()}
    assert sorted(rows_by_number) == list(range(1, df.count() + 1))
    return rows_by_number


def assert_uniform(values, allowed):
    """Assert that all values are allowed and pass a five-sigma chi-squared uniformity test."""
    counts, allowed = Counter(values), list(allowed)
    assert counts.keys() <= set(allowed)
    expected = counts.total() / len(allowed)
    degrees_of_freedom = len(allowed) - 1
    chi_squared = sum((counts[value] - expected) ** 2 / expected for value in allowed)
    assert chi_squared < degrees_of_freedom + 5 * math.sqrt(2 * degrees_of_freedom) + 5


def generate(spark, datasets, folder, **options):
    lookup_lists = create_literal_list(spark, SAMPLE_NAMES), create_literal_list(
        spark, SAMPLE_DOMAINS
    )
    return run_generate(spark, datasets, *lookup_lists, folder, **options)


def test_customer_names_and_emails_come_from_lookup_lists(spark, data_dir):
    names = listed("names", data_dir)
    domains = listed("domains", data_dir)[:5]
    combined_names = [
        " ".join(names[i - 2 : i + 1][::-1]) for i in range(2, len(names))
    ]
    customers = collect_sorted_by_number(synthetic.synthetic_customers(spark, data_dir))
    assert len(customers) == count_stored_rows("customers", data_dir)
    for row_no, row in customers.items():
        allowed = (
            [" ".join([names[row_no]] * 3)] if row_no < len(names) else combined_names
        )
        local_part, domain = row.emailid.split("@")
        assert (row.fullname, local_part) in {
            (name[:15], name.replace(" ", "")) for name in allowed
        }
        assert domain in domains and row.uniqueid == f"AAD-{row_no}"
        assert re.fullmatch(r"\d{3}-\d{3}-\d{4}", row.phonenos)


def test_random_customer_fields_are_uniform_and_independent(spark, large_dir):
    rows = synthetic.synthetic_customers(spark, large_dir).collect()
    profiles = [
        (age, sex, size) for age in range(10, 60) for sex in "MF" for size in range(8)
    ]
    assert_uniform([(row.age, row.gender, row.sizeoffamily) for row in rows], profiles)
    assert_uniform(
        [row.emailid.split("@")[1] for row in rows], listed("domains", large_dir)
    )
    for group, allowed in enumerate([range(100, 1000), range(1, 889), range(1, 9999)]):
        assert_uniform([int(row.phonenos.split("-")[group]) for row in rows], allowed)


def test_excess_policies_are_assigned_to_last_customer(spark, data_dir):
    num_customers = count_stored_rows("customers", data_dir)
    policies = collect_sorted_by_number(synthetic.synthetic_policies(spark, data_dir))
    assert len(policies) == count_stored_rows("policies", data_dir) > num_customers
    for row_no, row in policies.items():
        assert (row.policyid, row.customerid) == (
            f"PLY-{row_no}",
            str(min(row_no, num_customers)),
        )
        assert 2000 <= row.premium < 5000 and 250000 <= row.avgclaimamount < 500000
        assert row.tenure == 5 and 2015 <= row.startdate.year <= 2024


def test_payments_average_three_per_policy(spark, sample_dir):
    num_policies = count_stored_rows("policies", sample_dir)
    payments = collect_sorted_by_number(synthetic.synthetic_payments(spark, sample_dir))
    assert all(
        row.transactionref == f"TXN-PAY-{row_no}" for row_no, row in payments.items()
    )
    counts_by_policy = Counter(row.policyid for row in payments.values())
    assert [counts_by_policy[f"PLY-{i + 1}"] for i in range(num_policies)] == [
        4,
        *[3] * (num_policies - 2),
        2,
    ]
    counts_by_status = Counter(row.status for row in payments.values())
    assert counts_by_status["notreceived"] / len(payments) == pytest.approx(
        1 / 11, abs=0.01
    )

    dates = [row.datetime for row in payments.values()]
    months = [(year, month) for year in range(2015, 2025) for month in range(1, 13)]
    assert_uniform([(dt.year, dt.month) for dt in dates], months)
    for month_length in (28, 29, 30, 31):
        days = [
            dt.day
            for dt in dates
            if calendar.monthrange(dt.year, dt.month)[1] == month_length
        ]
        assert_uniform(days, range(1, month_length + 1))


def test_claims_and_complaints_reference_first_policies(spark, sample_dir):
    num_policies = count_stored_rows("policies", sample_dir)
    claims = collect_sorted_by_number(synthetic.synthetic_claims(spark, sample_dir))
    assert len(claims) == math.ceil(num_policies / 2)
    assert all(row.policyid == f"PLY-{row_no}" for row_no, row in claims.items())
    combinations = [
        (claim_type, report)
        for claim_type in ("THEFT", "ACCIDENT")
        for report in ("Yes", "No")
    ]
    assert_uniform(
        [(row.claimtype, row.policyfir) for row in claims.values()], combinations
    )

    complaints = collect_sorted_by_number(
        synthetic.synthetic_complaints(spark, sample_dir)
    )
    assert len(complaints) == 2 * math.ceil(num_policies / 20)
    policy_ids = [complaints[row_no].policyid for row_no in range(1, 10)]
    assert policy_ids == [
        f"PLY-{policy_no}" for policy_no in (1, 1, 2, 2, 2, 3, 4, 4, 4)
    ]


def test_output_depends_on_seed_but_not_on_partitioning(spark, sample_dir, monkeypatch):
    rows = collect_rows(synthetic.synthetic_customers(spark, sample_dir))
    assert (
        collect_rows(synthetic.synthetic_customers(spark, sample_dir, seed=1)) != rows
    )
    monkeypatch.setattr(synthesis, "ROWS_PER_TASK", 170)
    monkeypatch.setattr(synthesis, "MAX_INLINE_ENTRIES", 4)
    assert collect_rows(synthetic.synthetic_customers(spark, sample_dir)) == rows


def test_generated_dataset_sizes_scale_with_customer_count(spark, data_dir):
    num_customers = count_stored_rows("customers", data_dir)
    rows = generate_datasets_job(spark, data_dir).collect()
    assert Counter(row.dataset for row in rows) == {
        "customers": num_customers,
        "policies": num_customers,
        "claims": math.ceil(num_customers / 2),
        "complaints": 2 * math.ceil(num_customers / 20),
        "payments": 3 * num_customers,
    }
    line_patterns = {
        "customers": r"(\d+),AAD-\1,[^,]{1,15},[1-5]\d,[MF],[^ ,]+@[^ ,]+,[\d-]{12},[0-7]",
        "policies": rf"PLY-(\d+),\1,[2-4]\d{{3}},\d{{6}},5,{DATE_PATTERN}",
        "claims": rf"CLM-(\d+),PLY-\1,TXN-CLM-\1,{DATE_PATTERN},(THEFT|ACCIDENT),(Yes|No)",
        "complaints": rf"COM-(\d+),PLY-\d+,TXN-COM-\1,[^,]+,(rejected|resolved),{DATE_PATTERN}",
        "payments": rf"PAY-(\d+),PLY-\d+,TXN-PAY-\1,(not)?received,{DATE_PATTERN}",
    }
    for row in rows:
        assert re.fullmatch(line_patterns[row.dataset], row.line)[1] == str(row.row_no)
        first_field, second_field, *_ = row.line.split(",")
        assert row.record_id == first_field
        assert row.parent_id == (None if row.dataset == "customers" else second_field)


def test_generated_names_domains_and_months_are_uniform(spark):
    fields = (
        FieldRule("name", "string", joiner=" "),
        FieldRule("unstored", "string", store=False),
        FieldRule("address", "email"),
        FieldRule("day", "date", value_range="2023-NOW"),
    )
    dataset = Dataset("people", 1, fields)
    names = create_literal_list(spark, "abcd")
    domains = create_literal_list(spark, "stuvwxy")
    synthesizer = synthesis.Synthesizer(
        spark, {dataset: 200_000}, 0, 2024, names, domains
    )
    people_pdf = synthesizer.table(dataset).toPandas()
    assert_uniform(people_pdf.name[3:], ["c b a", "d c b"])
    assert_uniform(people_pdf.address.str[-1], "stuvw")
    assert_uniform(
        [(dt.year, dt.month) for dt in people_pdf.day],
        product([2023, 2024], range(1, 13)),
    )
    assert set(people_pdf.unstored) == {""}
    assert (people_pdf.address.str[:3] == people_pdf.name.str.replace(" ", "")).all()


def test_rerun_appends_part_files_with_headers(spark, folder):
    for _ in range(2):
        generated_df = generate(spark, STANDARD_BOOK[:2], folder, customers=30)
    parts = [
        part.read_text().splitlines()
        for part in Path(folder, "policies.csv").glob("part-*")
    ]
    assert {part[0] for part in parts} == {header("policies")}
    lines = [
        line
        for (line,) in collect_rows(generated_df.where("dataset = 'policies'"), "line")
    ]
    assert sorted(line for part in parts for line in part[1:]) == sorted(lines * 2)


def test_json_description_preserves_dataset_order(spark, tmp_path):
    agent_fields = [
        {"name": "agent", "type": "identity", "prefix": "AG", "seq": 1, "store": 1},
        {"name": "hired", "type": "date", "range": "2001-2001"},
        {"name": "short", "type": "string", "delimiter": "+", "length": 9, "store": 1},
        {"name": "bonus", "type": "number"},
    ]
    visit_fields = [
        {"name": "visit", "type": "identity", "seq": 1},
        {"name": "agent", "type": "identity", "ref": "zone_agents/2"},
        {"name": "kind", "type": "string", "options": "home"},
        {"name": "balance", "type": "number", "range": "-3--3"},
    ]
    description = {
        "zone_agents": {"records": 1, "fields": agent_fields},
        "visits": {"records": 2, "fields": visit_fields},
    }
    (tmp_path / "fields.json").write_text(json.dumps(description, indent=2))
    datasets = read_description(spark, str(tmp_path / "fields.json"))
    *visit_rows, (agent_line,) = collect_rows(
        generate(spark, datasets, str(tmp_path / "out")), "line"
    )
    assert visit_rows == [(f"{row_no},AG1,home,-3",) for row_no in range(1, 5)]
    assert re.fullmatch(r"AG1,2001-\d\d-\d\d,Brenna\+Br,", agent_line)


@pytest.mark.parametrize(
    "rule",
    [
        FieldRule("shape", "polygon"),
        FieldRule("parent", "identity", parent_ref="nowhere/1"),
        FieldRule("parent", "identity", parent_ref="policies/1"),
        FieldRule("parent", "identity", parent_ref="customers/0"),
        FieldRule("age", "number", value_range="60-10"),
        FieldRule("born", "date"),
    ],
)
def test_invalid_description_is_rejected_before_writing(spark, tmp_path, rule):
    datasets = [STANDARD_BOOK[0], Dataset("faulty", 1, (rule,)), STANDARD_BOOK[1]]
    with pytest.raises(DescriptionError):
        generate(spark, datasets, str(tmp_path), customers=10)
    assert not list(tmp_path.iterdir())


def test_empty_description_generates_no_lines(spark, empty_dir):
    assert (
        collect_rows(
            generate_datasets_job(spark, empty_dir), "dataset", "row_no", "line"
        )
        == []
    )
