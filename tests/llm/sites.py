"""Synthetic websites in many common layouts, with the ground-truth article text for each page."""

import itertools
import random
from typing import NamedTuple

from tests.llm.corpus import random_text

CONTAINER_STYLES = ("article", "main", "named", "opaque", "bare", "table")
BODY_STYLES = ("paragraphs", "breaks", "divs", "sections", "rich")
BOILERPLATE_STYLES = (
    "none",
    "comments",
    "inner_comments",
    "article_comments",
    "teasers",
    "inner_notice",
    "long_notice",
)


class SiteStyle(NamedTuple):
    """A site's article container (``frame``), text markup (``body``) and boilerplate (``extra``)."""

    frame: str
    body: str
    extra: str


STYLES = [
    SiteStyle(*combination)
    for combination in itertools.product(
        CONTAINER_STYLES, BODY_STYLES, BOILERPLATE_STYLES
    )
]


def generate_site(style, n_pages):
    """Yield the HTML and the expected article text of each page."""
    rng = random.Random(repr(style))
    notice = random_text(rng, 25)
    about = random_text(rng, 220)
    legal = random_text(rng, 20)

    def render_div(class_name, content):
        if style.frame in ("bare", "table"):
            return f"<div>{content}</div>"
        return f'<div class="{"q" + class_name[::-1] if style.frame == "opaque" else class_name}">{content}</div>'

    def render_links(count):
        return "".join(
            f'<a href="/{i}">{random_text(rng, 3)}</a> ' for i in range(count)
        )

    def render_comments():
        comments = [
            (random_text(rng, 2), random_text(rng, rng.randint(8, 60)))
            for _ in range(rng.randint(0, 7))
        ]
        entries = [
            f'{render_div("author", f"<a href=/u>{author}</a>")}<p>{text}</p>'
            for author, text in comments
        ]
        if style.extra == "article_comments" and style.frame in (
            "article",
            "main",
            "named",
        ):
            return render_div(
                "comments",
                "<h3>Comments</h3>"
                + "".join(f"<article>{entry}</article>" for entry in entries),
            )
        return render_div(
            "comments",
            "<h3>Comments</h3>"
            + "".join(render_div("comment", entry) for entry in entries),
        )

    def render_teasers():
        entries = (
            render_div(
                "teaser", f"<h3>{render_links(1)}</h3><p>{random_text(rng, 25)}</p>"
            )
            for _ in range(4)
        )
        return render_div("sidebar", "".join(entries))

    for _ in range(n_pages):
        title, blocks = random_text(rng, 7), [
            random_text(rng, rng.randint(15, 70)) for _ in range(rng.randint(2, 8))
        ]
        html_blocks = [
            _render_block(style.body, i, block) for i, block in enumerate(blocks)
        ]
        if style.extra == "inner_notice":
            html_blocks.insert(1, render_div("notice", f"<p>{notice}</p>"))
        inner_html = f"<h1>{title}</h1>{''.join(html_blocks)}{render_comments() if style.extra == 'inner_comments' else ''}"
        tag = style.frame
        article_html = (
            f"<{tag}>{inner_html}</{tag}>"
            if tag in ("article", "main")
            else render_div("story", inner_html)
        )
        boilerplate = {
            "comments": render_comments,
            "article_comments": render_comments,
            "teasers": render_teasers,
        }.get(style.extra, str)()
        boilerplate += (
            render_div("notice", f"<p>{about}</p>")
            if style.extra == "long_notice"
            else ""
        )
        if style.frame == "table":
            content_html = f"<table><tr><td>{render_links(5)}</td><td>{article_html}</td><td>{boilerplate}</td></tr></table>"
        else:
            content_html = render_div("page", article_html + boilerplate)
        html = f"<html><body>{render_div('menu', render_links(6))}{content_html}{render_div('footer', f'<p>{legal}</p>')}</body></html>"
        yield html, " ".join([title, *blocks])


def _render_block(body_style, index, block):
    if body_style == "rich":
        first, rest = block.split(" ", 1)
        variants = (
            f"<p><a href=/x>{first}</a> {rest}</p>",
            f"<h2>{first}</h2><p>{rest}",
            f"<ul><li>{first}<li>{rest}</ul>",
            f"<blockquote><p>{block}</p></blockquote>",
            f"<table><tr><td>{first}</td><td>{rest}</td></tr></table>",
            f"<pre>{first}\n  {rest}</pre>",
        )
        return variants[index % len(variants)]
    variants = {
        "paragraphs": "<p>{}</p>",
        "breaks": "{}<br><br>",
        "divs": "<div>{}</div>",
    }
    return variants.get(body_style, "<section><p>{}</p></section>").format(block)
