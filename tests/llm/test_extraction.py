"""Test main-text extraction on synthetic pages, and the minimum cut against a brute-force search."""

import random
from itertools import combinations, product

import pytest

from gaugeline.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
)
from gaugeline.llm.min_cut import min_cut_source_side
from tests.llm.corpus import collect_by_doc_id, make_dataframe

FIRST_PARAGRAPH = "The mill on the river was rebuilt last spring, and its wheel now turns for the first time in forty years."
SECOND_PARAGRAPH = "Volunteers carried every stone by hand, because the lane is too narrow for anything with an engine."
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport</a></ul>"
STORY_HTML = f"<p>{FIRST_PARAGRAPH}<ul><li>oak<li>slate</ul><p>{SECOND_PARAGRAPH}"
STORY_TEXT = f"{FIRST_PARAGRAPH} oak slate {SECOND_PARAGRAPH}"
UNMARKED_COMMENTS = (
    "<div>" + f"<div><b>A reader</b><p>{SECOND_PARAGRAPH}</div>" * 2 + "</div>"
)
FULL_PAGE = f"""<!DOCTYPE html><html><head><title>A <b>title</title><style>p {{}}</style><script>w("</p><p>x")</script>
    <body class="has-sidebar"><div id="cookie-notice">{SECOND_PARAGRAPH}</div><header><h1>Daily</h1></header><nav>{MENU_HTML}</nav>
    <!-- <p>old --><main><article><header><h1>The mill</h1></header><p>{FIRST_PARAGRAPH}<div class="ad top">Buy now.</div>
    <p>Yes.<p>{SECOND_PARAGRAPH}<form><label>Your address</label><input><button>Send</button></form>
    <section id="comments"><article><p>{FIRST_PARAGRAPH}</article></section></article><aside><p>{SECOND_PARAGRAPH}</aside></main>
    <footer>&copy; Daily</footer>"""

EXPECTED_TEXT_BY_PAGE = {
    FULL_PAGE: f"The mill {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}",
    f"<div>{MENU_HTML}</div><div><h2>The mill</h2><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div><div><div>© Daily</div></div>": (
        f"The mill {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
    ),
    f"<div><p>{FIRST_PARAGRAPH}<p><a href=x>Map</a><p>{SECOND_PARAGRAPH}</div><div><p><a href=x>Map</a></div>": f"{FIRST_PARAGRAPH} Map {SECOND_PARAGRAPH}",
    f"<div><p>We use cookies.</div><h1>The mill</h1><div>{STORY_HTML}</div>{UNMARKED_COMMENTS}": f"The mill {STORY_TEXT}",
    f"<main><article>{STORY_HTML}</article>{UNMARKED_COMMENTS}</main>": STORY_TEXT,
    f"<div>{STORY_HTML}</div><div><article><a href=x>Another story</a></article></div>": STORY_TEXT,
    f"<article><p>{FIRST_PARAGRAPH}</p>{MENU_HTML}</article>": FIRST_PARAGRAPH,
    f"<form><article><p>{FIRST_PARAGRAPH}</article></form>": FIRST_PARAGRAPH,
    "<article><p>Fish &amp;amp; ch<b>ip</b>s&#33;\n\t &lt;3&nbsp;&#x1F600;<br>1 < 2": "Fish &amp; chips! <3 😀 1 < 2",
    "<ARTICLE><p title='a > b'>Seen<span hidden>not <span>at</span> all</span> here<svg>no</svg>": "Seen here",
    "<article><table><tr><td>1<td>2<tr><td>3</table></span></div><h2 id=comments>Comments</h2>": "1 2 3 Comments",
    f"<article><p>{FIRST_PARAGRAPH}<a href='cut off": FIRST_PARAGRAPH,
    f"<article>a &#{'9' * 5000}; b<![strange]><script>never closed": "a � b",
    "<article>" + "<div>" * 5000 + "deep": "deep",
    "<article>" + f"<p>{FIRST_PARAGRAPH}" * 5000: " ".join([FIRST_PARAGRAPH] * 5000),
    FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    f"<nav>{MENU_HTML}</nav><footer>{FIRST_PARAGRAPH}</footer>": "",
    "": "",
    None: "",
}


def make_pages(spark, pages):
    return make_dataframe(spark, list(enumerate(pages)), "doc_id long, html string")


@pytest.mark.parametrize("training", [[], [FULL_PAGE] * 50])
def test_extracts_main_text_with_prior_and_trained_weights(spark, training):
    weights = fit_block_classifier(make_pages(spark, training))
    assert (weights == PRIOR_WEIGHTS) == (not training)
    extracted_df = extract_main_text(make_pages(spark, EXPECTED_TEXT_BY_PAGE), weights)
    assert collect_by_doc_id(extracted_df, "text") == list(
        EXPECTED_TEXT_BY_PAGE.values()
    )
    assert collect_by_doc_id(extracted_df, "n_chars") == list(
        map(len, EXPECTED_TEXT_BY_PAGE.values())
    )


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_minimizes_cost_then_source_side_size(seed):
    rng = random.Random(seed)
    terminal_capacities = [rng.randint(-6, 6) for _ in range(8)]
    edges = [
        (*endpoints, rng.randint(0, 4))
        for endpoints in combinations(range(8), 2)
        if rng.random() < 0.35
    ]

    def compute_cost(labels):
        unary_cost = sum(
            abs(capacity)
            for capacity, label in zip(terminal_capacities, labels)
            if label != (capacity > 0)
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        ), sum(labels)

    best_labels = min(product([False, True], repeat=8), key=compute_cost)
    assert min_cut_source_side(terminal_capacities, edges) == {
        node for node, label in enumerate(best_labels) if label
    }
