"""Small made-up web pages whose elements are labelled, to train the page model.

``data-part="main"`` marks an element as part of the article and ``data-part="other"``
as something else; what lies inside an element shares its label unless it has its
own. Elements outside any label only frame the page.
"""

from __future__ import annotations

_SENTENCE = "The council met on Monday and agreed to repair the old bridge before winter."
_LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "World", "Sport", "Culture"))

# Kind of block: elements, usual class or id words, content.
_OTHER = [
    (("nav", "div", "ul"), "nav menu navbar navigation breadcrumb breadcrumbs links toc", f"<ul>{_LINKS}</ul>"),
    (("header", "div"), "header masthead top topbar logo site brand", f"<h3><a href='/'>The Daily</a></h3><p>News since 1901</p><ul>{_LINKS}</ul>"),
    (("footer", "div"), "footer copyright legal bottom imprint colophon", "&copy; The Daily. All rights reserved. <p>Terms apply.</p>"),
    (("aside", "div", "section"), "sidebar side widget related recommended popular trending more teaser", f"<h3>Read next</h3><ul>{_LINKS}</ul><p>{_SENTENCE}</p>"),
    (("div", "aside", "ins", "section"), "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner", f"{_SENTENCE}"),
    (("div", "section", "dialog"), "cookie cookies consent notice alert warning gdpr popup modal overlay newsletter subscribe signup paywall", f"<p>{_SENTENCE}</p><button>Accept</button>"),
    (("form", "div"), "form search login contact register", "<label>Your name</label><input name=a><select><option>One</option></select><button>Send</button>"),
    (("section", "div", "ol"), "comments comment replies reply discussion respond disqus reader responses feedback", f"<h3>Comments</h3><p>{_SENTENCE}</p><div><p>I agree with this.</p></div>"),
    (("div", "ul"), "share social follow tags buttons toolbar", "<a href='#'>Share</a> <a href='#'>Print</a>"),
]
_MAIN = [
    ("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "article body"),
    ("div", "post entry"), ("section", "story text"), ("article", "story"), ("div", "main"),
]
_TEXTS = [
    f"<h1>Bridge to be repaired</h1><p>{_SENTENCE}</p><p>{_SENTENCE} {_SENTENCE}</p><p>Work starts soon.</p>",
    f"<h1>Bridge</h1><h2>What is planned</h2><p>{_SENTENCE} See <a href='/plan'>the plan</a>.</p><ul><li>New deck</li><li>New rails</li></ul>",
    f"<h1>Why it matters</h1><div><p>{_SENTENCE}</p><blockquote><p>{_SENTENCE}</p></blockquote></div><pre>a = 1</pre>",
    f"<h2>Costs</h2><p>No.</p><table><tr><th>Year</th><td>2001</td></tr></table><figure><figcaption>The bridge</figcaption></figure><p>{_SENTENCE}</p>",
]


# Parts of an article whose names are also in use for other blocks, and texts that are one link.
_NAMED_PARTS = (
    "discussion responses response feedback top bottom side more links tags contact legal-background legal-issues "
    "related-work related-research site-survey brand-history promotion-effects follow-up references sources"
).split()
_LINKED = [
    "<p><a href='/report'>The full report on the bridge</a></p>",
    f"<ol>{''.join(f'<li><a href=/{n}>Report {n} on the state of old bridges</a></li>' for n in range(4))}</ol>",
    f"<p>{_SENTENCE}</p><ul><li><a href='/deck'>The new deck</a></li></ul>",
]

_FRAMES = "wrap wrapper container page layout row column grid inner outer".split()


def labelled_pages() -> list[str]:
    """Each usual name of a surrounding block outside and inside an article, the other parts taking turns."""
    blocks = [(tag, word, content) for tags, words, content in _OTHER for word in words.split() for tag in tags]

    def part(tag: str, word: str, content: str) -> str:
        # Headings of any level occur in every kind of block.
        level = f"h{1 + (len(word) + len(tag)) % 4}"
        return f'<{tag} class="{word}" data-part="other">{content.replace("h3>", level + ">")}</{tag}>'

    unnamed = [part(tag, "", content) for tag, _, content in blocks if tag in ("nav", "header", "footer", "aside", "form")]
    pages = []
    for k, block in enumerate(blocks):
        for place in ("before", "inside", "after"):
            tag, word = _MAIN[len(pages) % len(_MAIN)]
            inside = ""
            if place == "inside":
                # Articles often hold several such blocks.
                near = [blocks[(k + step) % len(blocks)] for step in range(0, 70, 10)]
                inside = "".join(part(*b) for b in near if b[0] not in ("header", "footer"))
            name, linked = _NAMED_PARTS[len(pages) % len(_NAMED_PARTS)], _LINKED[len(pages) % len(_LINKED)]
            kind = ("section", "div")[k % 2]
            named = f'<{kind} id="{name}"><h2>More on the bridge</h2><p>{_SENTENCE}</p>{linked}</{kind}>{linked}'
            text = _TEXTS[len(pages) % len(_TEXTS)] + named
            main = f'<{tag} class="{word}" data-part="main">{text}{inside}</{tag}>'
            before = part(*block) if place == "before" else unnamed[k % len(unnamed)]
            after = part(*block) if place == "after" else unnamed[(k * 5 + 3) % len(unnamed)]
            frame = _FRAMES[len(pages) % len(_FRAMES)]
            body = [
                f"{before}{main}{after}",
                f'<div class="{frame}">{before}{main}{after}</div>',
                f'{before}<div id="{frame}"><div class="row">{main}{after}</div></div>',
            ][k % 3]
            pages.append(f"<html><body>{body}</body></html>")
    return pages
