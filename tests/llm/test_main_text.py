import html
import itertools
import re

import numpy as np
import pytest

from basketwatch.llm import jobs
from basketwatch.llm.corpus import read_corpus
from basketwatch.llm.main_text import (
    TreeModel,
    extract_main_text,
    fit_tree_model,
    label_by_markup,
    compute_marginals,
)
from basketwatch.llm.page_trees import DomForest
from tests.builders import load
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import generate_text

SCHEMA = "page_id long, url string, html string"
MENU_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(1, 6).split()
)
TITLE = generate_text(2, 6)
PARAGRAPHS = [
    generate_text(3, 60),
    "Short.",
    generate_text(4, 40),
    generate_text(5, 50),
]
BODY_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE_TEXT = " ".join([TITLE, *PARAGRAPHS])
OTHER_TEXT = generate_text(6, 14)

LAYOUTS = {
    "furniture inside the article": f"""<header><h1>Site</h1></header><nav><ul>{MENU_HTML}</ul></nav><main><article>
        <header><h1>{TITLE}</h1></header><div class="adSlot"><p>{OTHER_TEXT}</p></div>{BODY_HTML}<aside><p>{OTHER_TEXT}</p></aside>
        <form><label>{OTHER_TEXT}</label><textarea><p>x</textarea></form><section id="comments"><h2>Comments</h2>
        <article><p>{generate_text(7, 900)}</p></article></section></article><div>{OTHER_TEXT}</div></main><footer>{OTHER_TEXT}""",
    "named boxes": f"""<body class="has-sidebar"><div class="cookie-notice">{OTHER_TEXT}</div><div id="menu">{MENU_HTML}</div>
        <div class="page with-sidebar"><h1>{TITLE}</h1><div class="post-body">{BODY_HTML}</div>
        <div class="sidebar"><p>{OTHER_TEXT}</p></div></div><div class="footer">{OTHER_TEXT}</div>""",
    "nameless boxes": f"""<div><ul>{MENU_HTML}</ul></div><div>{OTHER_TEXT}</div><div><h1>{TITLE}</h1>{BODY_HTML}</div>
        <div><p><a href="/more">{OTHER_TEXT}</a></p></div><div>&copy; {OTHER_TEXT}</div>""",
    "table": f"""<table><tr><td><ul>{MENU_HTML}</ul><td><h2>{TITLE}</h2>{BODY_HTML}<tr><td>{OTHER_TEXT}</table>""",
    "teasers": f"""<div><article><h3>{OTHER_TEXT}</h3></article></div><article><h1>{TITLE}</h1>{BODY_HTML}</article>""",
    "page inside a form": f"""<form><div><ul>{MENU_HTML}</ul></div><div><h1>{TITLE}</h1>{BODY_HTML}</div></form>""",
}


@pytest.fixture(scope="module")
def model(spark, small_data_dir) -> TreeModel:
    return fit_tree_model(label_by_markup(read_corpus(spark, small_data_dir, "pages")))


def test_belief_propagation_matches_brute_force_marginals():
    forest = DomForest(["<div><p>a<p>b</div><p>c", "d"])
    rng = np.random.default_rng(0)
    scores = rng.normal(size=len(forest.parent))
    coupling = rng.normal(size=(2, 2))
    states = np.array(list(itertools.product((0, 1), repeat=len(scores))))
    parents = states[:, forest.parent[forest.parent >= 0]]
    children = states[:, forest.parent >= 0]
    probabilities = np.exp(states @ scores + coupling[parents, children].sum(axis=1))
    probabilities /= probabilities.sum()

    node_marginals, edge_marginals = compute_marginals(forest, scores, coupling)
    assert node_marginals == pytest.approx(probabilities @ states)
    for parent, child in itertools.product((0, 1), repeat=2):
        assert edge_marginals[parent, child] == pytest.approx(
            probabilities @ ((parents == parent) & (children == child)).sum(axis=1)
        )


def test_extracts_article_from_unseen_layouts(frame, model):
    pages_df = frame(
        [(page_id, name, page) for page_id, (name, page) in enumerate(LAYOUTS.items())],
        SCHEMA,
    )
    assert dict(
        collect_sorted_rows(extract_main_text(pages_df, model), "url", "text")
    ) == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_training_labels_can_override_prior(frame):
    def make_page(seed: int) -> str:
        return f"<div><h1>{generate_text(seed, 5)}</h1><p>{generate_text(seed + 100, 50)}</p><p>{generate_text(seed + 200, 50)}</p></div>"

    training_df = frame(
        [(make_page(n), [False, True, None]) for n in range(150)],
        "html string, is_content array<boolean>",
    )
    held_out_df = frame([(1, "", make_page(500))], SCHEMA)
    body = f"{generate_text(600, 50)} {generate_text(700, 50)}"
    assert (
        extract_main_text(held_out_df, TreeModel.prior()).first().text
        == f"{generate_text(500, 5)} {body}"
    )
    assert (
        extract_main_text(held_out_df, fit_tree_model(training_df)).first().text == body
    )


def test_extraction_handles_edge_case_html(frame, model):
    long_text = generate_text(8, 100_000)
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "<article>a<b>b</b> &amp;lt;\n&#x41;&nbsp;<br>c<p>1 < 2</i><script>'</p>'</script>!": "ab &lt; A c 1 < 2!",
        "<ARTICLE><p hidden>x</p><p style='display: none'>x</p>y<!-- x --><button>x</button>z<p class=": "yz",
        "<article>" + "<div>" * 3_000 + "deep": "deep",
        f"<article>&#{'9' * 5_000};🙂": "\ufffd🙂",
        f"<article><p>{long_text}": long_text,
    }
    rows = [(None, None, page, "stale", "stale") for page in cases] * 2
    extracted_df = extract_main_text(
        frame(rows, f"{SCHEMA}, text string, n_chars string"), model
    )
    assert_rows_equal(
        collect_sorted_rows(extracted_df),
        [(None, None, text, len(text)) for text in cases.values()] * 2,
    )


def test_empty_input_returns_prior_model_and_no_rows(frame):
    fitted_model = fit_tree_model(label_by_markup(frame([], SCHEMA)))
    assert (fitted_model.weights == TreeModel.prior().weights).all()
    assert extract_main_text(frame([], SCHEMA), fitted_model).isEmpty()


def test_job_extracts_article_from_held_out_pages(spark, data_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page["page_id"], extract_article_text(page["html"]))
        for page in load(data_dir, "pages")
    ]
    assert_rows_equal(
        collect_sorted_rows(
            jobs.page_main_text(spark, data_dir, training_pages=40), "page_id", "text"
        ),
        expected,
    )
