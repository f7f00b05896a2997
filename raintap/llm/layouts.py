"""Made-up page layouts with known main text, on which the block labeller is trained.

Names of elements and classes are those in common use on the web; the words come from
real pages, so that only layout tells main text and the rest apart.
"""

from __future__ import annotations

import numpy as np

# Wrappers of main text.
MAIN = ["<article>", "<main>", '<div class="content">', '<div class="post">', '<div class="entry-content">',
        '<div class="article-body">', '<div id="main-content">', '<section class="story">', '<div class="text">',
        '<div class="post-body">', '<div role="main">', '<div id="content" class="page">', "<section>", "<div>", ""]

# Wrappers of everything else, by what they hold.
OTHER = {
    "menu": ["<nav>", '<div class="menu">', '<div class="navbar">', '<ul class="nav">', '<div id="navigation">',
             '<div class="breadcrumbs">', '<nav class="main-menu">', '<div class="pagination">', '<div role="navigation">'],
    "header": ["<header>", '<div id="header">', '<div class="site-header">', '<div class="masthead">',
               '<div class="top-bar">', '<header class="banner">', '<div class="logo">', '<div class="branding">'],
    "side": ["<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="widget">',
             '<div class="related-posts">', '<section class="recommended">', '<div class="trending">',
             '<aside class="most-read">'],
    "notice": ['<div class="cookie-notice">', '<div class="consent">', '<div id="gdpr-banner">', '<div class="alert">',
               '<div class="popup">', '<div class="notice">', '<div role="alert">', '<div class="modal">',
               '<div class="subscribe">', '<section class="cookies">', '<div class="paywall">', '<div class="disclaimer">'],
    "advert": ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">',
               '<div class="sponsored">', '<div class="promo">', '<div id="ad-slot">', '<section class="promotion">'],
    "form": ["<form>", '<form class="search">', '<form id="newsletter">', '<div class="newsletter">',
             '<form class="login-form">', '<form class="contact">', "<fieldset>"],
    "comments": ['<div id="comments">', '<section class="comments">', '<div class="comment-list">',
                 '<ol class="commentlist">', '<div class="discussion">', '<div class="replies">',
                 '<section id="disqus-thread">', '<div class="reader-comments">'],
    "footer": ["<footer>", '<div id="footer">', '<div class="site-footer">', '<div class="copyright">',
               '<footer class="legal">', '<div class="footer-links">', '<div class="site-info">'],
    "share": ['<div class="share">', '<div class="social-links">', '<ul class="sharing">', '<div class="toolbar">'],
}


def page(rng: np.random.Generator, words: list[str]) -> tuple[str, list[bool]]:
    """A page, and for each of its text blocks whether it is main text."""
    parts: list[str] = []
    labels: list[bool] = []

    def say(low: int, high: int) -> str:
        return " ".join(words[i] for i in rng.integers(0, len(words), rng.integers(low, high)))

    def one(of: list[str]) -> str:
        return of[rng.integers(len(of))]

    def block(start: str, text: str, end: str, main: bool) -> None:
        parts.append(start + text + end)
        labels.append(main)

    def close(wrapper: str) -> str:
        return f"</{wrapper[1:].split()[0].strip('>')}>" if wrapper else ""

    def other(kind: str) -> None:
        wrapper = one(OTHER[kind])
        parts.append(wrapper)
        if kind in ("menu", "share") or rng.random() < 0.2:
            parts.append("<ul>")
            for _ in range(rng.integers(1, 8)):
                block('<li><a href="/">', say(1, 4), "</a></li>", False)
            parts.append("</ul>")
        elif kind == "comments":
            for _ in range(rng.integers(1, 5)):
                inner = one(['<div class="comment">', "<li>", "<article>", '<div class="comment-body">', "<div>"])
                parts.append(inner)
                for _ in range(rng.integers(1, 3)):
                    block("<p>", say(2, 60), "</p>", False)
                parts.append(close(inner))
        else:
            for _ in range(rng.integers(1, 4)):
                tag = one(["p", "div", "h3", "span", "label", "h2", "li", ""])
                if tag in ("", "span", "label"):
                    tag, inner = "div", tag
                    block(f"<div><{inner}>" if inner else "<div>", say(1, 30), f"</{inner}></div>" if inner else "</div>",
                          False)
                else:
                    block(f"<{tag}>", say(1, 40), f"</{tag}>", False)
        parts.append(close(wrapper))

    def items() -> None:
        """A list, a table, terms with their meanings, or code: all main text."""
        kind, many = one(["ul", "ol", "table", "dl", "pre"]), rng.integers(1, 7)
        parts.append(f"<{kind}>")
        if kind == "table":
            columns = rng.integers(1, 5)
            for row in range(many + 1):
                parts.append("<tr>")
                for column in range(columns):
                    cell = "th" if row == 0 or (column == 0 and many % 2) else "td"
                    block(f"<{cell}>", say(1, 6), f"</{cell}>", True)
                parts.append("</tr>")
        elif kind == "pre":
            block("<code>", say(1, 40), "</code>", True)
        else:
            link = rng.random() < 0.2
            for _ in range(many):
                if kind == "dl":
                    block("<dt>", say(1, 4), "</dt>", True)
                    block("<dd>", say(1, 30), "</dd>", True)
                else:
                    block("<li>" + '<a href="/x">' * link, say(1, 15), "</a>" * link + "</li>", True)
        parts.append(f"</{kind}>")

    kinds = list(OTHER)
    for kind in ("header", "menu", "notice", "advert"):
        if rng.random() < 0.45:
            other(kind)
    outer, wrapper = one(["", "", "<div>", '<div id="page">', '<div class="container">']), one(MAIN)
    parts.append(outer + wrapper)
    if rng.random() < 0.7:
        top = rng.random() < 0.15 and wrapper == "<article>"
        block("<header><h1>" if top else "<h1>", say(2, 12), "</h1></header>" if top else "</h1>", True)
    for _ in range(rng.integers(1, 25)):
        tag = one(["p", "p", "p", "p", "p", "h2", "li", "blockquote", "td", "div", "pre", "figcaption", "h3"])
        link = one(["", "", "", '<a href="/x">'])
        block(f"<{tag}>{link}", say(1, 5) + ("</a> " if link else " ") + say(1, 80), f"</{tag}>", True)
        if rng.random() < 0.12:
            items()
        if rng.random() < 0.06:
            other(one(kinds))
    parts.append(close(wrapper))
    for kind in ("share", "side", "advert", "form", "comments", "menu"):
        if rng.random() < 0.3:
            other(kind)
    parts.append(close(outer))
    for kind in ("side", "comments", "notice", "footer"):
        if rng.random() < (0.7 if kind == "footer" else 0.25):
            other(kind)
    return "<body>" + "".join(parts) + "</body>", labels
