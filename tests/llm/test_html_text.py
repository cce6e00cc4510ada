"""Main text of made-up pages: nothing of the article is lost, and other parts still go."""

import itertools
import random
import time

import numpy as np
import pytest

from featurelab.llm import html_text as ht

SENTENCE = "The ferry left the harbour late and came back with two boats in tow."
PARTS = {
    "a paragraph that is one link": ("<p><a href=/x>All sailings of the season</a></p>", "All sailings of the season"),
    "linked references": ("<ol><li><a href=/1>Smith 1999</a><li><a href=/2>Jones 2004</a></ol>", "Smith 1999\nJones 2004"),
    "discussion": (f'<section id="discussion"><h2>Discussion</h2><p>{SENTENCE}</p></section>', f"Discussion\n{SENTENCE}"),
    "related work": (f'<section id="related-work"><p>{SENTENCE}</p></section>', SENTENCE),
    "legal background": (f'<section id="legal-background"><p>{SENTENCE}</p></section>', SENTENCE),
    "responses": (f'<section id="responses"><p>{SENTENCE}</p></section>', SENTENCE),
    "top": (f'<div class="top"><p>{SENTENCE}</p></div>', SENTENCE),
    "svg": ("<svg><title>Map</title><text>North quay</text></svg>", "North quay"),
}
OTHERS = [
    '<section class="comments"><p>I disagree.</p></section>', '<div class="ad">Buy now.</div>', "<nav><a href=/>Home</a></nav>",
    '<div class="share"><a href=#>Share</a></div>', "<form><label>Mail</label><input></form>",
    '<div class="related"><ul><li><a href=/a>Next story</a></ul></div>',
]


@pytest.mark.parametrize("part", PARTS)
@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<div class=page><main><article class=post>{}</article></main></div>"])
def test_article_parts_stay(part, wrap):
    html, text = PARTS[part]
    page = wrap.format(f"<h1>Late ferry</h1><p>{SENTENCE}</p>{html}<p>{SENTENCE}</p>{''.join(OTHERS)}")
    page = f"<html><body><header>Daily</header><nav><ul><li><a href=/>Home</a></ul></nav>{page}<footer>&copy; Daily</footer></body></html>"
    assert ht.main_text(page) == f"Late ferry\n{SENTENCE}\n{text}\n{SENTENCE}"


def test_marginals_equal_a_sum_over_all_states():
    rng = random.Random(2)
    model = ht.default_model()
    for _ in range(20):
        page = ht.Page([ht.Element("page", -1)])
        for k in range(1, 6):
            tag, word = rng.choice(["div", "p", "nav", "article"]), rng.choice(["top", "comments", "none"])
            page.elements.append(ht.Element(tag, rng.randrange(k), frozenset([word]), None, rng.randrange(50), 0))
        names = ht._features(page)
        local = np.array([np.sum([model.feature.get(n, [0.0] * 3) for n in row], axis=0) for row in names])
        found = np.zeros((6, 3))
        for states in itertools.product(range(3), repeat=6):
            weight = np.log(model.root[states[0]]) + local[range(6), states].sum()
            weight += sum(np.log(model.follow[states[e.parent]][s]) for e, s in zip(page.elements[1:], states[1:]))
            found[range(6), states] += np.exp(weight)
        assert np.allclose(model.marginals(page), found / found.sum(axis=1, keepdims=True), atol=1e-6)


@pytest.mark.parametrize("html", ["<i>" * 20_000 + "<div>x" * 20_000, "<p><li>" + "<b>" * 20_000 + "<h1>x</h1>" * 20_000])
def test_unclosed_tags_take_linear_time(html):
    ht.default_model()
    start = time.process_time()
    ht.read_page(html)
    assert time.process_time() - start < 2
