"""Tests for main-text extraction from HTML. All pages and hosts in this file are synthetic."""

import html
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa

from riskledger.llm.extraction import TemplateRules, extract_main_text, page_texts
from riskledger.llm.suffix_array import max_owner_counts, suffix_array
from riskledger.sources.scratch import get_checkpoint_folder
from tests.llm.support import (
    apply_random_edits,
    create_df,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)


def create_pages_df(spark, rows):
    return create_df(
        spark, list(rows), page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def extract_page_texts(spark, pages, rules=TemplateRules()):
    rows = [(n, f"https://{host}/{n}", page) for n, (host, page) in enumerate(pages)]
    return [
        row.text
        for row in sorted(
            extract_main_text(create_pages_df(spark, rows), rules).collect()
        )
    ]


def test_suffix_array_and_shared_substring_counts_match_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        sequences = [
            rng.choices(range(rng.randint(1, 3)), k=rng.randint(0, 14))
            for _ in range(4)
        ]
        flat = [token for sequence in sequences for token in sequence]
        tokens = np.array(flat, np.uint64)
        sequence_ids = np.repeat(range(4), list(map(len, sequences)))
        assert suffix_array(tokens).tolist() == sorted(
            range(len(flat)), key=lambda pos: flat[pos:]
        )

        ngrams = [
            [sequence[pos : pos + 3] for pos in range(len(sequence) - 2)]
            for sequence in sequences
        ]
        expected = [
            max(
                (
                    sum(ngram in other_ngrams for other_ngrams in ngrams)
                    for ngram in sequence_ngrams[max(pos - 2, 0) : pos + 1]
                ),
                default=1,
            )
            for sequence, sequence_ngrams in zip(sequences, ngrams)
            for pos in range(len(sequence))
        ]
        assert max_owner_counts(tokens, sequence_ids, 3).tolist() == expected


def test_detects_repeated_boilerplate_without_semantic_markup(spark):
    quote = generate_text("quote", 12)

    def make_page(n):
        body = [
            generate_text(n, 3),
            generate_text(f"a{n}", 40),
            *[quote] * (n % 10 == 0),
            generate_text(f"b{n}", 25),
        ]
        markup = (
            "<div><div>Home</div><div>News</div><div>Sport</div><div>About us</div></div>"
            f"<div class=k1>{generate_text(f'advert {n % 2}', 9)}</div>"
            f"<div class=k2><h1>{body[0]}</h1><p>{'<p>'.join(body[1:])}</div>"
            f"<div>{generate_text('legal', 15)} {n} {generate_text('more', 10)}</div>"
        )
        return markup, "\n\n".join(body)

    markups, expected = zip(*map(make_page, range(120)))
    pages = [("big.example", markup) for markup in markups]
    assert extract_page_texts(spark, pages) == list(expected)
    assert extract_page_texts(spark, pages, TemplateRules(group_bytes=40_000)) == list(
        expected
    )
    single_page_texts = extract_page_texts(
        spark, [("one.example", markups[1]), ("two.example", markups[3])]
    )
    assert all("About us" in text for text in single_page_texts)


def test_removes_ads_repeated_only_across_groups(spark):
    bodies = [generate_text(n, 40) for n in range(120)]
    pages = [
        (
            "big.example",
            f"<div class=k1>{generate_text(f'advert {n % 40}', 9)}</div><p>{body}",
        )
        for n, body in enumerate(bodies)
    ]
    assert extract_page_texts(spark, pages, TemplateRules(group_bytes=3000)) == bodies


def test_extracted_text_is_independent_of_group_size(spark):
    rng = random.Random(0)

    def make_page(n):
        blocks = [
            generate_text(n, 30),
            *[generate_text("notice", 10)] * (n % 10 < 7),
            generate_text(f"q{n % 25}", n % 12),
        ]
        return (
            f"<nav>{generate_text(rng.random(), 3)}</nav><div class=k1>{generate_text(f'advert {n % 9}', 9)}</div>"
            f"{'<article>' * (n % 3 == 0)}<p>{'<p>'.join(blocks)}"
        )

    pages = [
        (f"{rng.choice('ab')}.example", make_page(rng.randrange(40)))
        for _ in range(150)
    ]
    pages += [("copies.example", make_page(1)) for _ in range(20)]
    pages += [("bare.example", markup) for markup in [None, "", "<p>one"] * 4]
    pages += [("small.example", make_page(2))]
    expected = extract_page_texts(spark, pages)
    for size in (300, 5000):
        assert (
            extract_page_texts(spark, pages, TemplateRules(group_bytes=size))
            == expected
        )


def test_intermediate_files_are_smaller_than_input(spark, tmp_path):
    def get_parquet_size(folder):
        return sum(file.stat().st_size for file in Path(folder).rglob("*.parquet"))

    bodies = [generate_text(n, 3000) for n in range(200)]
    rows = [
        (
            n,
            f"https://big.example/{n}",
            f"<div>{generate_text('legal', 15)}</div><p>{body}",
        )
        for n, body in enumerate(bodies)
    ]
    create_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages")
    pages = spark.read.parquet(f"{tmp_path}/pages")
    initial_size = get_parquet_size(get_checkpoint_folder(spark))
    texts = extract_main_text(pages, TemplateRules(group_bytes=500_000))
    assert [row.text for row in sorted(texts.collect())] == bodies
    assert (
        0
        < get_parquet_size(get_checkpoint_folder(spark)) - initial_size
        < 0.8 * get_parquet_size(tmp_path)
    )


def test_detects_boilerplate_per_host_within_shared_group(spark):
    notice = generate_text("notice", 10)
    bodies = [generate_text(n, 30) for n in range(60)]
    hosts = [f"{n}.example" if n % 2 else "big.example" for n in range(60)]
    pages = [(host, f"<p>{notice}<p>{body}") for host, body in zip(hosts, bodies)]
    expected = [
        f"{notice}\n\n{body}" if n % 2 else body for n, body in enumerate(bodies)
    ]
    assert extract_page_texts(spark, pages, TemplateRules(group_bytes=4000)) == expected


def test_uses_markup_heuristics_for_single_page_host(spark):
    page = """<html><head><title>Title</title><script>var a = "</p>";</script><style>p{}</style>
        <body class="has-sidebar"><header>Site</header><nav><ul><li>Menu<li>More</ul></nav>
        <div id=cookieNotice>Accept</div><!-- <p>remark -->
        <article><header><h1>Fish &amp; chips</h1></header><div class="ad-slot">Buy</div>
        <p>One <b>bo</b>ld\n\t word<br>after&nbsp;&#x1F600; &lt;p&gt;<span class=share>Share</span>
        <p><a href="x>y">All link</a><ul><li>first<li>second</ul></span><p hidden>unseen</p>
        <form><label>Mail</label></form>
        <section id="comments"><article><p>A reader writes</p></article></section></article>
        <aside>Related</aside><p>Outside</p><footer>Legal"""
    assert extract_page_texts(spark, [("one.example", page)]) == [
        "Fish & chips\n\nOne bold word after 😀 <p>\n\nAll link\n\nfirst\n\nsecond"
    ]


def test_removes_only_site_wide_boilerplate_from_article_elements(spark):
    notice = generate_text("notice", 10)
    quote = generate_text("quote", 20)
    original = generate_text("original", 200)
    bodies = [[generate_text(n, 30), *[quote] * (n < 4)] for n in range(10)]
    pages = [
        ("a.example", f"<article><p>{'<p>'.join([*body, notice])}") for body in bodies
    ]
    near_duplicates = [apply_random_edits(original, n, 1) for n in range(8)]
    pages += [("b.example", f"<article><p>{text}") for text in near_duplicates]
    assert extract_page_texts(spark, pages) == [
        *map("\n\n".join, bodies),
        *near_duplicates,
    ]


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 30)
    long_text = generate_text(2, 100_000)
    rows = [
        (None, None, "<p>nameless"),
        (1, "http://a.example", None),
        (2, "", ""),
        (3, "http://b.example/", f"<p>{text}"),
        (3, "http://b.example/", f"<p>{text}"),
        (4, "HTTP://B.example/copy", f"<p>{text}"),
        (5, "http://c.example", "<div>" * 5000 + long_text),
        (6, "no url", "1 < 2 <![odd]> </p></div><b"),  # Deliberately malformed HTML
    ]
    result = extract_main_text(
        with_clashing_columns(create_pages_df(spark, rows))
    ).orderBy("page_id")
    texts = [row.text for row in result.collect()]
    assert texts[:-1] == ["nameless", "", "", text, text, text, long_text]
    assert texts[-1].startswith("1 < 2")
    assert extract_page_texts(spark, []) == []


def test_extracts_article_text_from_stored_pages(spark, large_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_stored_rows(large_dir, "pages")
    }
    rows = page_texts(spark, large_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
