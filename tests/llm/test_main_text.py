"""Tests for main text extraction. All pages and URLs here are synthetic."""

import html
import random
import re
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_sorted_by_id,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tradeloom.llm.jobs import page_texts
from tradeloom.llm.main_text import BoilerplateRules, extract_main_text
from tradeloom.llm.suffix_array import PassageIndex, build_suffix_array

# The markup has no semantic hints, so boilerplate can only be detected by its repetition across pages.
NON_SEMANTIC_TEMPLATE = (
    "<div><div>Home</div><div>News</div><div>About us</div><div>Contact</div></div>"
    "<div><h1>{title}</h1>{body}<p>Sign up today to get stories like this one every week.</p></div>"
    "<div><div>All rights reserved by the owners of {host}, whose terms you accept. Page {number}</div></div>"
)
MARKUP_TEST_CASES = {
    None: "",
    "": "",
    "plain  &amp;\n simple &#x1F600; &lt;b&gt;": "plain & simple 😀 <b>",
    "<title>T</title><script>a='</p>'</script><style>p{}</style><!-- c --><p>one<b>t</b>wo<br>three<p>four": (
        "onetwo three four"
    ),
    "<header>Site</header><nav>Menu</nav><article><header><h1>Head</h1></header><p>Body <a href=x>link</a>"
    "<div class='ad-slot'>Buy</div><form>Mail</form><p hidden>no<p>End<section id=comments><article>First!</article>"
    "</section></article><aside>More</aside><div>Stray</div><footer>Foot</footer>": "Head Body link End",
    "<form><div class=sidebar-left><article><h1>Wrapped</h1><p>whole</p></article></div></form>": "Wrapped whole",
    "<body class=nav-open><div class=has-sidebar><ul><li><a>Home</a><li><a>Up</a></ul><p>Text</div>": "Text",
    "<div class=x1>Teaser</div><div class=x2><h1>Title</h1><p>The first part is long</div><div class=x2><p>Rest</div>"
    "<div class=x3><div><p>A reader writes</div></div>": "Title The first part is long Rest",
    "<table><tr><td class=x1>Side<td class=x2><div><h1>Title</h1></div><section><p>The first part</section>"
    "<ul><li>Rest</ul></table>Last words": "Title The first part Rest",
    "<nav>Only a menu</nav>": "",
    "</p></div><![bad[ x ]]><p>after stray tags": "after stray tags",
    "<div>" * 20_000 + "deep": "deep",
}


def extract_texts(
    spark, rows: list[tuple], rules: BoilerplateRules = BoilerplateRules()
) -> list[str]:
    pages_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "page_id long, url string, html string",
    )
    extracted = collect_sorted_by_id(
        extract_main_text(with_conflicting_columns(pages_df.coalesce(2)), rules),
        "page_id",
    )
    assert [page["url"] for page in extracted] == [url for url, _ in rows]
    assert all(page["n_chars"] == len(page["text"]) for page in extracted)
    return [page["text"] for page in extracted]


@pytest.mark.parametrize("length", [1, 2, 3, 6])
def test_shared_passages_match_brute_force_search(length):
    rng = random.Random(length)
    pages = [rng.choices(range(2), k=rng.randint(1, 30)) for _ in range(12)]
    passages = [
        [tuple(page[i : i + length]) for i in range(len(page) - length + 1)]
        for page in pages
    ]
    expected = {
        start + i: sum(passage in other for other in passages)
        for start, page_passages in zip(
            accumulate(map(len, pages), initial=0), passages
        )
        for i, passage in enumerate(page_passages)
    }
    tokens = np.concatenate(pages)
    index = PassageIndex(tokens, np.repeat(range(12), list(map(len, pages))), length)
    assert (
        dict(zip(index.starts, index.pages_among(np.ones(12, bool))[index.numbers]))
        == expected
    )
    expected_order = sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + length].tolist()
    )
    assert build_suffix_array(tokens, length)[0].tolist() == expected_order


@pytest.mark.parametrize("use_markup", [False, True])
def test_removes_boilerplate_by_repetition_and_keeps_republished_articles(
    spark, monkeypatch, use_markup
):
    monkeypatch.setattr("tradeloom.llm.main_text.GROUP_PAGES", 32)
    rng, rows, expected = random.Random(1), [], []
    for host, num_pages in {"large.example": 150, "small.example": 8}.items():
        shared_quote = [prose(rng, 60)]
        articles = [
            [
                prose(rng, 6),
                prose(rng, 70),
                *shared_quote * (i % 4 == 0),
                prose(rng, 40),
            ]
            for i in range(num_pages)
        ]
        for page_number, (title, *paragraphs) in enumerate([*articles, articles[1]]):
            body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
            page = NON_SEMANTIC_TEMPLATE.format(
                title=title, body=body, host=host, number=page_number
            )
            rows.append((f"https://{host}/{page_number}", page))
            expected.append(" ".join([title, *paragraphs]))
    assert (
        extract_texts(spark, rows, BoilerplateRules(use_markup=use_markup)) == expected
    )


def test_extracted_text_is_independent_of_group_size(spark, monkeypatch):
    rng, cases = random.Random(3), []
    # Each advert appears on only two of many pages without <article>; one more is shared by a page with it and one without.
    for advert in [prose(rng, 12) for _ in range(20)] * 2:
        text = prose(rng, 40)
        cases.append(("bare", f"<div><p>{text}</p></div><div>{advert}</div>", text))
    advert, text = prose(rng, 12), prose(rng, 40)
    cases.append(("mixed", f"<div><p>{text}</p></div><div>{advert}</div>", text))
    for i in range(30):
        text = prose(rng, 40)
        cases.append(
            (
                "mixed",
                f"<article><p>{text}</p></article><div>{advert * (i == 0)}</div>",
                text,
            )
        )
    # One notice is on exactly 80% of the distinct pages and the other on one page fewer; two pages are heavily duplicated.
    boilerplate = prose(rng, 12)
    common_notice = prose(rng, 12)
    for i in range(40):
        main_paragraphs = [prose(rng, 60), *[common_notice] * (i < 31)]
        page = "<article>" + "".join(
            f"<p>{paragraph}</p>"
            for paragraph in [*main_paragraphs, *[boilerplate] * (i < 32)]
        )
        cases += [("marked", page, " ".join(main_paragraphs))] * (
            50 if i in (0, 39) else 1
        )
    mirrored_text = prose(rng, 80)
    cases += [
        ("mirror", f"<p>{mirrored_text}</p><script>track({i})</script>", mirrored_text)
        for i in range(20)
    ]
    cases += [("blank", page, "") for page in [None, "", "<nav>Menu</nav>"] * 5]
    rows = [
        (i, f"https://{host}.example/{i}", page)
        for i, (host, page, _) in enumerate(cases)
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)

    def extract_with_group_size(size: int) -> list[dict]:
        monkeypatch.setattr("tradeloom.llm.main_text.GROUP_PAGES", size)
        return collect_sorted_by_id(extract_main_text(pages_df), "page_id")

    baseline = extract_with_group_size(1000)
    assert [page["text"] for page in baseline] == [text for *_, text in cases]
    assert extract_with_group_size(24) == baseline
    assert extract_with_group_size(2) == baseline


@pytest.mark.parametrize("group_pages", [1000, 24])
def test_detects_boilerplate_per_host_layout(spark, monkeypatch, group_pages):
    monkeypatch.setattr("tradeloom.llm.main_text.GROUP_PAGES", group_pages)
    rng, cases = random.Random(4), []
    news_notice = prose(rng, 12)
    recipe_notice = prose(rng, 12)
    mirrored_text = prose(rng, 80)
    for layout, notice, num_pages in [
        ("news", news_notice, 40),
        ("recipe", recipe_notice, 12),
    ]:
        for i in range(num_pages):
            # One recipe quotes the news notice, which is not boilerplate in the recipe layout.
            main_paragraphs = [
                prose(rng, 60),
                *[news_notice] * ((layout, i) == ("recipe", 0)),
            ]
            body = "".join(
                f"<p>{paragraph}</p>" for paragraph in [*main_paragraphs, notice]
            )
            cases.append(
                (
                    f"<div class='{layout} post-{i}'><article>{body}</article></div>",
                    " ".join(main_paragraphs),
                )
            )
    cases += [
        (
            f"<article><p>{mirrored_text}</p></article><script>track({i})</script>",
            mirrored_text,
        )
        for i in range(8)
    ]
    rows = [(f"https://mixed.example/{i}", page) for i, (page, _) in enumerate(cases)]
    assert extract_texts(spark, rows) == [text for _, text in cases]


def test_removes_rare_boilerplate_outside_articles_regardless_of_group_size(
    spark, monkeypatch
):
    rng = random.Random(5)
    adverts = [prose(rng, 12) for _ in range(50)] * 2
    bodies = [
        f"<article><p>{prose(rng, 40)}</p></article><div>{advert}</div>"
        for advert in adverts
    ]
    rows = [(i, f"https://marked.example/{i}", body) for i, body in enumerate(bodies)]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    baseline = collect_sorted_by_id(extract_main_text(pages_df), "page_id")
    monkeypatch.setattr("tradeloom.llm.main_text.GROUP_PAGES", 50)
    assert collect_sorted_by_id(extract_main_text(pages_df), "page_id") == baseline
    assert [page["n_removed_words"] for page in baseline] == [
        len(advert.split()) for advert in adverts
    ]


def test_plan_parses_pages_and_extracts_passages_only_once(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("tradeloom.llm.main_text.GROUP_PAGES", 16)
    texts_df = page_texts(spark, sample_dir)
    texts_df.collect()
    plan = (
        texts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("ArrowEvalPython") == 1
    assert len(re.findall("- Exchange .*REPARTITION_BY_COL", plan)) == 1


def test_uses_markup_rules_when_no_content_repeats(spark):
    rows = [
        (f"http://host{i}.example" if i > 2 else None, page)
        for i, page in enumerate(MARKUP_TEST_CASES)
    ]
    assert extract_texts(spark, rows) == list(MARKUP_TEST_CASES.values())


def test_keeps_long_article_duplicated_on_every_page_of_host(spark):
    article = prose(random.Random(2), 20_000)
    rows = [
        ("http://mirror.example/a", f"<p>{article}</p><script>track({i // 2})</script>")
        for i in range(14)
    ]
    assert extract_texts(spark, rows) == [article] * 14


def test_extracts_text_for_duplicate_rows_with_null_ids(spark):
    rows = [(None, None, "<p>one two three four five six seven</p>")] * 3
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [
        page.n_chars for page in extract_main_text(pages_df.coalesce(1)).collect()
    ] == [33] * 3


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_sample_rows(sample_dir, "pages")
    }
    assert {
        page.page_id: page.text for page in page_texts(spark, sample_dir).collect()
    } == expected
