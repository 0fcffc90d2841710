"""Tests for main-text extraction on synthetic sites, some of which require template inference."""

import html
import random
import re
from collections import Counter, defaultdict

from fluebook.llm.html_outline import TEXT
from fluebook.llm.html_slots import ROOT_CLASS, infer_class_nesting
from fluebook.llm.html_templates import (
    infer_templates,
    find_equivalence_classes,
    extract_main_text,
    parse_pages,
)
from fluebook.llm.queries import page_texts
from tests.comparing import collect_by_key
from tests.llm.samples import generate_prose, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def words(seed, n_words):
    return " ".join(generate_prose(seed, n_words).split())


def site(spark, htmls, host="news.example.org"):
    rows = [
        (page_id, host and f"https://{host}/{page_id}", page)
        for page_id, page in enumerate(htmls)
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(3)


def collect_page_texts(pages_df):
    texts_by_id = collect_by_key(extract_main_text(pages_df), "page_id", "text")
    return [texts_by_id[page_id] for page_id in sorted(texts_by_id)]


def extract_texts_by_host(spark, sites):
    """Extract all sites in one run and return the page texts by site. Pages under the key ``None`` have no host."""
    pages = [(name, page) for name, htmls in sites.items() for page in htmls]
    urls = {
        name: name and f"https://site{index}.example.org/"
        for index, name in enumerate(sites)
    }
    pages_df = spark.createDataFrame(
        [(page_id, urls[name], page) for page_id, (name, page) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    texts_by_site = defaultdict(list)
    for (name, _), text in zip(pages, collect_page_texts(pages_df), strict=True):
        texts_by_site[name].append(text)
    return texts_by_site


def make_non_semantic_page(page_id, n_reply_words=5):
    """Return a page without semantic tags or class names, and its expected article text."""
    paragraphs = [words(100 * page_id + index, 40) for index in range(2 + page_id % 3)]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    page = (
        f"<div>{words(7777, 400)}</div><div><h2>Story {page_id}</h2>{body}<p>Tell a friend about us.</p></div>"
        f"<div>{words(page_id + 5000, n_reply_words)}</div>"
    )
    return page, "\n\n".join([f"Story {page_id}", *paragraphs])


def test_job_extracts_exact_article_text_from_sample_data(spark, medium_data):
    expected = {}
    for page_id, url, page in spark.read.parquet(
        f"{medium_data}/pages.parquet"
    ).collect():
        blocks = re.split(
            r"</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected[page_id] = (url, text, len(text))
    assert (
        collect_by_key(
            page_texts(spark, medium_data), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


def test_template_removes_boilerplate_that_single_page_extraction_misses(
    spark, as_if_huge
):
    pages, articles = zip(
        *[
            make_non_semantic_page(page_id, 900 if page_id == 4 else 5)
            for page_id in range(12)
        ],
        strict=True,
    )
    assert collect_page_texts(
        with_clashing_columns(site(spark, pages), "host", "text", "slots")
    ) == list(articles)
    assert all(
        words(7777, 400) in text
        for text in collect_page_texts(site(spark, pages[:4], host=None))
    )


def test_paragraph_class_is_nested_in_page_class(spark):
    (template,) = infer_templates(
        parse_pages(site(spark, [make_non_semantic_page(n)[0] for n in range(9)] * 2))
    ).collect()
    paragraph_class, page_class = sorted(
        template.classes, key=lambda eq_class: len(eq_class.members)
    )
    assert (
        len(paragraph_class.members),
        paragraph_class.parent,
        paragraph_class.n_pages,
    ) == (2, page_class.class_id, 9)
    assert (len(page_class.members), page_class.parent, len(template.constant)) == (
        12,
        ROOT_CLASS,
        2,
    )


def test_out_of_order_or_interleaved_classes_are_invalid():
    class_by_token = {1: 10, 2: 10, 3: 20, 4: 20, 5: 30, 6: 30}
    assert infer_class_nesting([1, 3, 4, 9, 3, 4, 2], class_by_token) == {
        10: ((1, 2), ROOT_CLASS),
        20: ((3, 4), 10),
    }
    assert infer_class_nesting([1, 3, 4, 4, 3, 5, 2, 6], class_by_token) == {
        10: ((1, 2), ROOT_CLASS),
        20: None,
        30: None,
    }


def test_near_duplicate_articles_and_quoted_lines_are_not_boilerplate(spark):
    shared_text = words(1, 80)
    near_duplicates = [
        f"<nav>Home</nav><article><p>{shared_text}</p><p>Edit {n}</p></article>"
        for n in range(12)
    ]
    assert collect_page_texts(site(spark, near_duplicates)) == [
        f"{shared_text}\n\nEdit {n}" for n in range(12)
    ]
    articles = [[words(n, 60), *["A common line."] * (n % 3 > 0)] for n in range(20)]
    pages_with_quote = ["<article><p>" + "<p>".join(blocks) for blocks in articles]
    assert collect_page_texts(site(spark, pages_with_quote)) == [
        "\n\n".join(blocks) for blocks in articles
    ]


def test_handles_markup_edge_cases_on_pages_without_host(spark):
    cases = {
        None: "",
        "": "",
        "just  text &amp;amp; 1 < 2 &#x1F642;&#"
        + "9" * 5000
        + ";": "just text &amp; 1 < 2 🙂�",
        "<title>T</title><P TITLE='a>b'>un<b>bro</b>ken<br>line"
        "<!-- <p>no --><script>'</p>'</script><p>\n two ": "unbroken line\n\ntwo",
        "<header><h1>Site</h1></header><div class='cookie-bar'>Accept</div>"
        "<main><article><header><h1>Head</h1></header>"
        "<p>One <span hidden>x</span><a href=/a>link</a></p><div class=ad>Buy</div><ul><li>a<li>b</ul><form>Mail</form>"
        "<div id=comments><article><p>First! And more besides.</p></article></div>"
        "</article></main><aside>See</aside>": "Head\n\nOne link\n\na\n\nb",
        "<div class='page has-sidebar'><h1>Head</h1><p>The text.</p>"
        "<div class=sidebar>More</div></div>": "Head\n\nThe text.",
        "<div><a href=/>Home</a> <a href=/b>News</a></div><p>Body <button>Like</p><p>cut <a href='": "Body\n\ncut",
        "<div>" * 20_000 + "deep" + "</span></li>" * 2_000: "deep",
        "<p>x" * 30_000 + "<a b='" * 30_000: "\n\n".join("x" * 30_000),
    }
    assert collect_page_texts(site(spark, list(cases), host=None)) == list(
        cases.values()
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages_df = spark.createDataFrame(
        [(None, "//example.org", "<p>same</p>")] * 10, PAGES_SCHEMA
    )
    assert (
        list(map(tuple, extract_main_text(pages_df).collect()))
        == [(None, "//example.org", "same")] * 10
    )
    assert extract_main_text(site(spark, [])).count() == 0


def make_obfuscated_page(layout, page_id):
    """Return a page with obfuscated class names, teasers, replies and a rotating ad, and its expected article text."""
    rng = random.Random(f"{layout} {page_id}")

    def make_text(min_words, max_words):
        return words(rng.getrandbits(40), rng.randint(min_words, max_words))

    def make_links(count):
        return (
            "<ul>"
            + "".join(
                f"<li><a href=/x>{make_text(1, 4)}</a></li>" for _ in range(count)
            )
            + "</ul>"
        )

    blocks = [("h1", make_text(4, 9))]
    blocks += [
        (rng.choice(["p"] * 6 + ["h2", "blockquote"]), make_text(10, 90))
        for _ in range(rng.randint(1, 9))
    ]
    elements = [f"<{tag}>{content}</{tag}>" for tag, content in blocks]
    elements.insert(2, f"<div class=k7><p>{words(rng.randrange(4), 12)}</p></div>")
    story = "".join(elements)
    teasers = f"<h3>More</h3><p>{make_text(15, 40)}</p>{make_links(4)}"
    replies = "".join(
        f"<div class=z><b>{make_text(1, 1)}</b><p>{make_text(5, 50)}</p></div>"
        for _ in range(page_id % 5)
    )
    header = f"<div class=t>The Daily {layout}{make_links(6)}</div>"
    footer = f"<div class=u>{words(9, 25)}</div>"
    body = {
        "columns": f"<div><div class=a>{story}</div><div class=b>{replies}</div></div><div class=c>{teasers}</div>",
        "table": f"<table><tr><td>{teasers}<td>{story}</table><div>{replies}</div>",
        "flat": f"<div>{teasers}</div><div>{story}</div>{replies}",
    }[layout]
    return header + body + footer, "\n\n".join(content for _, content in blocks)


def test_extracts_articles_despite_obfuscated_or_misleading_class_names(spark):
    naming_schemes = {
        "meaningless": {},
        "swapped": {
            "a": "sidebar",
            "b": "content",
            "c": "post",
            "z": "entry",
            "k7": "text",
            "t": "body",
            "u": "main",
        },
        "all suspect": {
            "a": "comments",
            "b": "ad",
            "c": "footer",
            "z": "menu",
            "k7": "nav",
            "t": "share",
            "u": "side",
        },
    }
    sites, expected = {}, {}
    for layout in ("columns", "table", "flat"):
        pages, articles = zip(
            *[make_obfuscated_page(layout, page_id) for page_id in range(40)],
            strict=True,
        )
        for scheme, class_names in naming_schemes.items():
            split_pages = [re.split(r"(?<=class=)(\w+)", page) for page in pages]
            sites[layout, scheme] = [
                "".join(class_names.get(fragment, fragment) for fragment in page)
                for page in split_pages
            ]
            expected[layout, scheme] = list(articles)
    assert extract_texts_by_host(spark, sites) == expected


def test_extracts_article_regardless_of_surrounding_markup_with_and_without_host(spark):
    layouts = [
        '<div class="content no-sidebar"><article><h2>{}</h2><p>{}</p><p>{}</p></article></div>',
        '<h1>{}</h1><article class="post category-social"><p>{}</p><p>{}</p></article>',
        "<form><div><h2>{}</h2><p>{}</p><p>{}</p></div></form>",
        "<p hidden>x<b>y<article><h1>{}</h1><p>{}<p>{}</article>",
        "<ul><li hidden><div>x<li><a href=/>Back</a></ul><article><h1>{}</h1><p>{}<p>{}</article>",
        "<article><h1>{}</h1><table><tr><td hidden>x<td>{}</table><dl><dt hidden>x<dd>{}</dl></article>",
        '<article><h1>{}</h1><div class="body share"><p>{}</p><p>{}</p></div><div class=ad>Buy</div></article>',
        "<article><header class=entry-header><h2>{}</h2></header><h3 class=section-header>{}</h3><p>{}</article>",
        "<div class=no-sidebar><div class=title><h1>{}</h1></div><article><p>{}</p><p>{}</p></article></div>",
        "<div><h1>{0}</h1><p>{1}<p>{2}</div><div id=comments><article><p>Re: {1} {1}</article></div>",
        "<div><h2>{0}</h2><p>{1}<p>{2}<h3 class=comments>Said</h3><div id=comments>"
        + "<div class=c>{1}</div>" * 6,
        "<div>" * 20_000
        + "<nav>Up</nav><article><h1>{}</h1><p>{}</p><p>{}</p></article><footer>Down</footer>",
    ]
    stories = [(words(n, 6), words(n + 100, 50), words(n + 200, 30)) for n in range(4)]
    page_layouts = [
        f"<nav><a href=/>Home</a></nav>{layout}<footer>Legal</footer>"
        for layout in layouts
    ]
    sites = {
        site_id: [layout.format(*story) for story in stories]
        for site_id, layout in enumerate(page_layouts, 1)
    }
    articles = ["\n\n".join(story) for story in stories]
    actual = extract_texts_by_host(
        spark, {**sites, None: [pages[0] for pages in sites.values()]}
    )
    assert actual == {
        **dict.fromkeys(sites, articles),
        None: articles[:1] * len(layouts),
    }


def test_preserves_constant_recipe_headings_for_any_host_size(spark):
    recipes = [
        (words(n, 4), "Ingredients", words(n + 100, 20), "Method", words(n + 200, 60))
        for n in range(50)
    ]
    body = "<h1>{}</h1><h2>{}</h2><p>{}</p><section><h2>{}</h2><p>{}</p></section>"
    cases = [(tag, size) for tag in ("article", "div") for size in (1, 3, 7, 8, 50)]
    render_page = "<nav>Home</nav><{0}>{1}</{0}><footer>Legal</footer>".format
    actual = extract_texts_by_host(
        spark,
        {
            (tag, n): [render_page(tag, body.format(*r)) for r in recipes[:n]]
            for tag, n in cases
        },
    )
    assert actual == {
        (tag, size): ["\n\n".join(recipe) for recipe in recipes[:size]]
        for tag, size in cases
    }


def test_equivalence_classes_match_explicit_occurrence_vectors(spark):
    outlines_df = parse_pages(
        site(
            spark,
            [make_obfuscated_page("columns", page_id)[0] for page_id in range(30)],
        )
    )
    pages = outlines_df.collect()
    counts = [Counter(page.tokens) for page in pages]
    tokens_by_vector = defaultdict(set)
    for token in set().union(*counts):
        tokens_by_vector[tuple(count[token] for count in counts)].add(token)
    text_tokens = {
        token
        for page in pages
        for token, bits in zip(page.tokens, page.bits, strict=True)
        if bits & TEXT
    }
    expected = {
        frozenset(tokens)
        for vector, tokens in tokens_by_vector.items()
        if vector.count(0) <= 24 and tokens - text_tokens
    }
    assert {
        frozenset(row.members)
        for row in find_equivalence_classes(outlines_df).collect()
    } == expected
    assert len(expected) > 4
