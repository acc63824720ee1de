"""Tests for main-text extraction. All pages, hosts and reader comments are synthetic."""

import html
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from airledger.llm.alignment import find_lcs_indices
from airledger.llm.extraction import extract_main_text
from airledger.llm.queries import page_texts
from tests.llm.corpus import random_sentence, read_sample_table


def make_pages_df(spark, rows):
    schema = pa.schema({"url": "string", "html": "string"})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def extract_texts(spark, rows) -> dict:
    return dict(
        extract_main_text(make_pages_df(spark, rows)).select("url", "text").collect()
    )


def assert_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lengths[i + 1][j + 1] = max(
                lengths[i][j] + (a == b), lengths[i][j + 1], lengths[i + 1][j]
            )
    indices = find_lcs_indices(left, right)
    remaining = iter(right)
    assert len(indices) == lengths[-1][-1] and indices == sorted(set(indices))
    assert all(left[index] in remaining for index in indices)


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    assert_longest_common_subsequence(left, right)


@pytest.mark.parametrize("distinct", [1, 2, 5, 40])
def test_alignment_is_exact_with_many_duplicate_lines(distinct):
    rng = random.Random(distinct)
    for _ in range(10):
        pair = (rng.choices(range(distinct), k=rng.randrange(300)) for _ in range(2))
        assert_longest_common_subsequence(*pair)


def test_aligns_large_pages_with_reordered_lines():
    lines = list(range(200_000))
    assert find_lcs_indices(lines, lines[50_000:] + lines[:50_000]) == lines[50_000:]
    assert len(find_lcs_indices([0, 1] * 20_000, [1, 0] * 20_000)) == 39_999


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_diffing_removes_unmarked_boilerplate_regardless_of_partitioning(
    spark, small_tasks, request, partitions
):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    request.addfinalizer(lambda: spark.conf.set(config_key, original_value))
    spark.conf.set(config_key, partitions)
    rows, expected = [], {}
    for index, (section, n) in enumerate(
        (s, n) for s in ("news", "shop") for n in range(10, 35)
    ):
        url = f"{'http://A' if n % 2 else 'https://a'}.example/{section}/{n}#top"
        lines = [
            f"All of {section}",
            random_sentence(index, 9),
            random_sentence(index + 99, 9),
            f"Leave {section}",
        ]
        rows.append((url, "".join(f"<div>{line}</div>" for line in lines)))
        expected[url] = "\n".join(lines[1:3]), min(index, 4) + min(49 - index, 4), 2
    rows.append(
        ("https://b.example/news/20", "<div>All of news</div><div>Own text.</div>")
    )
    expected[rows[-1][0]] = "All of news\nOwn text.", 0, 0
    actual = extract_main_text(make_pages_df(spark, rows)).collect()
    assert {row.url: row[1:] for row in actual} == expected


def test_keeps_duplicate_pages_and_quotes_but_removes_in_article_boilerplate(spark):
    bodies = [
        [random_sentence(n, 9), *["A quoted passage."] * (n < 3)] for n in range(9)
    ]
    rows = [
        (
            f"//a.example/{n}",
            f"<article><p>{'<p>'.join(body)}<p>Tell a friend.</article>",
        )
        for n, body in enumerate(bodies)
    ]
    mirrors = [
        (f"//b.example/x?from={n}", f"<p>Story.<div class=ad>{n}</div>")
        for n in range(5)
    ]
    expected = {url: "\n".join(body) for (url, _), body in zip(rows, bodies)}
    assert extract_texts(spark, rows + mirrors) == expected | dict.fromkeys(
        dict(mirrors), "Story."
    )


def test_uses_only_markup_for_pages_without_neighbours(spark):
    expected = {
        "<title>T</title><style>p{}</style><script>a='</p>'</script><!-- <p>x -->One": "One",
        "<p> a \n b&nbsp;<b>c</b>d &lt;i&gt; &#233;": "a b cd <i> é",
        "d<br>e<P title='>'>1 < 2": "d\ne\n1 < 2",
        "<header>Site</header><nav>Menu</nav><div>Text</div><footer>End</footer>": "Text",
        "<div id='cookie-notice'>OK?</div><div class='post has-sidebar'>Text</div>": "Text",
        "<ul><li><a href=/>Home</a></ul><p>See <a href=/x>this</a>.<form>Find</form>": "See this.",
        "Teaser<main><p>Text<span hidden>unseen</span><aside>More</aside></main>": "Text",
        "Top<article><header><h1>Title</h1></header>Text<article>Me!</article>": "Title\nText",
        "<article>Text</article><div class=comments><article>First!</article></div>": "Text",
        "</div></p><div>Open<script>never closed": "Open",
        "<div class=c3ad4f>Text</div><div id=top_ad2>Buy</div>": "Text",
        "<nav>Only a menu</nav>": "",
        f"&#{'1' * 5000}; &#{'0' * 5000}233; &#x{'f' * 5000};": "\ufffd é \ufffd",
    }
    rows = [(f"https://{n}.example/", page) for n, page in enumerate(expected)]
    assert extract_texts(spark, rows) == {url: expected[page] for url, page in rows}


def test_extracts_article_inside_page_level_wrapper(spark):
    story = f"<h1>Title</h1><p>{random_sentence(1)}</p>"
    text = f"Title\n{random_sentence(1)}"
    sidebar = "<div class=sidebar><article>Teaser</article></div>"
    expected = {
        f"<form id=page><nav>Home</nav><article>{story}</article>{sidebar}</form>": text,
        f"Skip<div class=content-sidebar-wrap><article>{story}</article>{sidebar}</div>": text,
        f"<FORM><div class=layout-sidebar>{story}<form>Find</form><footer>End": text,
        f"<p>Short.</p><div id=comments><article>{story}</article></div>": "Short.",
        f"<p>Short.</p><div style='display: none'>{story}</div>": "Short.",
        f"<article>Short.</article><div class=related><article>{story}</article></div>": "Short.",
        f"<form>{random_sentence(2)}</form>": "",
    }
    rows = [(f"https://{n}.example/", page) for n, page in enumerate(expected)]
    assert extract_texts(spark, rows) == {url: expected[page] for url, page in rows}


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    expected = []
    for page in read_sample_table(sample_dir, "pages").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(row[:4] for row in page_texts(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_handles_nulls_long_pages_duplicates_column_collisions_and_empty_input(spark):
    lines = [f"Line {n}" for n in range(60_000)]
    rows = [
        (None, None),
        (None, "x"),
        ("", "y"),
        ("a.example/1", None),
        ("a.example/2", ""),
    ]
    rows += [("a.example/3", "z")] * 2 + [("a.example/3", "<div>".join(lines))]
    extra_columns = dict.fromkeys(
        ["key", "nearby", "packed", "host", "range", "text"], lit("mine")
    )
    actual = extract_main_text(
        make_pages_df(spark, rows).withColumns(extra_columns)
    ).collect()
    assert sorted(row.text for row in actual) == [
        "",
        "",
        "",
        "\n".join(lines),
        "x",
        "y",
        "z",
        "z",
    ]
    assert {(row.key, row.nearby, row.packed) for row in actual} == {("mine",) * 3}
    assert extract_texts(spark, []) == {}
