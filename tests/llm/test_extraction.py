"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import re
from html import unescape

from tests.llm.support import (
    sort_rows,
    generate_random_text,
    load_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import collect_by_key, get_sample_dir, values
from wardlens.llm.extraction import extract_main_text
from wardlens.llm.queries import page_texts

PAGE_SCHEMA = "page_id long, url string, html string"

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just\n text": "just text",
    "<p>1 < 2 &amp;&lt;b&gt; &#x1F600;&nbsp;caf&eacute;<p>un<b>closed<br>line": "1 < 2 &<b> 😀 café\n\nunclosed line",
    '<title>t</title><SCRIPT>a="</p><p>x"</SCRIPT><style>p{}</style><!-- <p>no --><p title="a>b">yes<!-- cut': "yes",
    "<header>h</header><nav>n</nav><p>body</p><aside>a</aside><form>f<p>g</p></form><footer>f</footer>": "body",
    '<body class="ad"><div class="has-sidebar">kept</div><div id=cookie-bar>c</div><div hidden>h</div>': "kept",
    "<div><a href=/>Home</a> <a href=/b>About</a></div><p>See <a href=/c>this</a> page</p>": "See this page",
    "<div>outside</div><main>crumbs<article><header><h1>Title</h1></header><ul><li>a<li>b</ul>": "Title\n\na\n\nb",
    '<article><p>one <span class="ad">buy</span>two<div class="comments"><article>me too</article></div>': "one two",
    "<table><tr><td>a<td>b</table></div></span>c<textarea><p>typed</textarea>": "a\n\nb\n\nc",
    "<div>" * 20_000
    + generate_random_text(1, 200_000)
    + "&#"
    + "9" * 5000
    + ";": generate_random_text(1, 200_000)
    + "\ufffd",
}


def build_non_semantic_page(page_id, article):
    """Build a page whose menu, ad and legal notice can be identified as boilerplate only by repetition."""
    sections = {
        "a": generate_random_text("menu", 12),
        "b": generate_random_text(page_id % 4, 10),
        "c": f"<p>{article}</p>",
        "d": generate_random_text("legal", 20),
    }
    return "".join(
        f'<div class="{css_class}">{content}</div>'
        for css_class, content in sections.items()
    )


def test_extracts_main_text_from_standalone_pages(spark):
    rows = [(page_id, None, html) for page_id, html in enumerate(SINGLE_PAGE_CASES)]
    pages_df = add_conflicting_columns(table(spark, rows, PAGE_SCHEMA), "text", "host")
    actual = collect_by_key(extract_main_text(pages_df), "page_id", "text", "n_chars")
    assert actual == {
        page_id: (text, len(text))
        for page_id, text in enumerate(SINGLE_PAGE_CASES.values())
    }


def test_removes_repeated_boilerplate_and_keeps_duplicate_articles(either):
    articles = [
        generate_random_text(f"article{min(page_id, 195)}", 60)
        for page_id in range(200)
    ]
    rows = [
        (page_id, f"http://big.test/{page_id}", build_non_semantic_page(page_id, text))
        for page_id, text in enumerate(articles)
    ]
    rows += [(None, "http://small.test/", build_non_semantic_page(0, articles[0]))] * 30
    rows += [(None, "http://small.test/", build_non_semantic_page(4, articles[4]))]
    extracted_df = extract_main_text(
        table(either, rows, PAGE_SCHEMA), shard_bytes=70_000
    )
    actual = values(extracted_df, "page_id", "text", "n_repeated_blocks")
    expected = [*enumerate(articles), *[(None, articles[0])] * 30, (None, articles[4])]
    assert sort_rows(actual) == sort_rows([(*row, 3) for row in expected])


def test_repeats_within_a_page_or_across_hosts_are_not_boilerplate(spark):
    repeated_text = generate_random_text("refrain", 20)
    rows = [
        (
            n,
            f"http://host{n}.test/",
            f"<p>{repeated_text}</p><p>{repeated_text}</p><p>{n}</p>",
        )
        for n in range(3)
    ]
    actual = collect_by_key(
        extract_main_text(table(spark, rows, PAGE_SCHEMA)), "page_id", "text"
    )
    assert actual == {n: f"{repeated_text}\n\n{repeated_text}\n\n{n}" for n in range(3)}


def test_removes_boilerplate_but_keeps_duplicate_content_in_article_tag(spark):
    boilerplate = generate_random_text("insert", 12)
    duplicate_text = generate_random_text("copied", 60)
    rows = [
        (
            n,
            "http://a.test/",
            f"<article><p>{generate_random_text(n, 60)}</p><div>{boilerplate}</div></article>",
        )
        for n in range(5)
    ]
    rows += [
        (n, "http://b.test/", f"<article><h1>{n}</h1><p>{duplicate_text}</p></article>")
        for n in range(5, 10)
    ]
    actual = collect_by_key(
        extract_main_text(table(spark, rows, PAGE_SCHEMA)), "page_id", "text"
    )
    assert actual == {
        n: generate_random_text(n, 60) if n < 5 else f"{n}\n\n{duplicate_text}"
        for n in range(10)
    }


def test_removes_notice_shared_by_only_two_pages_of_large_host(either):
    def build_page(page_id):
        return f"<div class=notice>{generate_random_text(f'notice{page_id // 2}', 15)}</div><p>{generate_random_text(page_id, 60)}</p>"

    rows = [(page_id, "http://big.test/", build_page(page_id)) for page_id in range(60)]
    extracted_df = extract_main_text(table(either, rows, PAGE_SCHEMA), shard_bytes=2000)
    assert collect_by_key(extracted_df, "page_id", "text") == {
        page_id: generate_random_text(page_id, 60) for page_id in range(60)
    }


def test_removes_boilerplate_on_two_pages_but_keeps_duplicate_content_in_main_tag(
    spark,
):
    def generate_body(page_id):
        return generate_random_text(min(page_id, 18), 40)

    def build_page(page_id):
        # Two pairs of pages each share a boilerplate block. The second block is longer than the page body.
        boilerplate = (
            f"<div>{generate_random_text(f'insert{page_id // 2}', 12 if page_id < 2 else 60)}</div>"
            * (page_id < 4)
        )
        return f"<main><p>{generate_body(page_id)}</p>{boilerplate}</main>"

    rows = [(n, "http://a.test/", build_page(n)) for n in range(20)]
    rows += [
        (
            n,
            "http://b.test/",
            f"<main><h1>{generate_random_text(n, 10)}</h1><p>{generate_body(0)}</p></main>",
        )
        for n in (20, 21)
    ]
    expected = {
        n: (
            generate_body(n)
            if n < 20
            else f"{generate_random_text(n, 10)}\n\n{generate_body(0)}"
        )
        for n in range(22)
    }
    for shard_bytes in (2**22, 700):
        extracted_df = extract_main_text(
            table(spark, rows, PAGE_SCHEMA), shard_bytes=shard_bytes
        )
        assert collect_by_key(extracted_df, "page_id", "text") == expected


def test_keeps_short_trailing_block_on_large_host(spark):
    rows = [
        (
            n,
            "http://big.test/",
            build_non_semantic_page(n, generate_random_text(n, 60))
            + f"<p>by author{n}</p>",
        )
        for n in range(20)
    ]
    extracted_df = extract_main_text(table(spark, rows, PAGE_SCHEMA), shard_bytes=5000)
    assert collect_by_key(extracted_df, "page_id", "text") == {
        n: f"{generate_random_text(n, 60)}\n\nby author{n}" for n in range(20)
    }


def test_result_is_independent_of_shard_size(spark):
    def build_semantic_page(page_id, n_boilerplate_pages):
        boilerplate = f"<div>{generate_random_text('insert', 12)}</div>" * (
            page_id < n_boilerplate_pages
        )
        return f"<nav>{generate_random_text('menu', 9)}</nav><article><p>{generate_random_text(page_id, 40)}</p>{boilerplate}</article>"

    # The repeated block just meets the boilerplate threshold on one host and is one page short on the other.
    rows = [
        (
            n,
            f"http://{n_boilerplate_pages}.test/",
            build_semantic_page(n, n_boilerplate_pages),
        )
        for n in range(50)
        for n_boilerplate_pages in (29, 30)
    ]
    rows += [
        (100 + n, "http://29.test/", build_semantic_page(0, 29)) for n in range(3000)
    ]
    rows += [
        (
            n,
            "http://plain.test/",
            build_non_semantic_page(n, generate_random_text(min(n, 37), 60)),
        )
        for n in range(40)
    ]
    rows += [
        (None, "http://plain.test/", html)
        for html in (None, "", "", "word", "<p>", build_semantic_page(0, 0))
    ]
    rows += [(n, "http://blank.test/", " " * n) for n in range(40)]
    pages_df = table(spark, rows, PAGE_SCHEMA)
    baseline, *sharded_results = (
        sort_rows(extract_main_text(pages_df, shard_bytes=n).collect())
        for n in (2**22, 5000, 700)
    )
    assert sharded_results == [baseline, baseline]
    assert len(baseline) == len(rows)
    assert {
        row.url for row in baseline if generate_random_text("insert", 12) in row.text
    } == {"http://29.test/"}


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article_text(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    actual = collect_by_key(
        page_texts(spark, get_sample_dir("sf0.1")), "page_id", "text"
    )
    assert actual == {
        row["page_id"]: extract_article_text(row["html"])
        for row in load_sample_rows("pages", "sf0.1")
    }


def test_empty_table(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []
