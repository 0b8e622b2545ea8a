"""Composed web pages that the block labeller is trained on.

Nothing here is taken from a real page: words are random letters, mixed with the short
phrases that menus, notices and footers use, and layouts are drawn at random.
"""

from __future__ import annotations

import numpy as np

_SYLLABLES = ("an ba chen de ein für gar ho ing ju ka lé mo nt ou pre que ra sch tion un ve wo ción zu é ä the er "
              "of in st re ble ment eau los ado keit ung and th").split()
_MENU = ("Home About Contact Login Search News Shop Start Kontakt Anmelden Suche Accueil Connexion Recherche Inicio Buscar "
         "Blog Help Forum Archive Sports World RSS Next Previous Share Print").split()
_NOTICES = ("We use cookies to improve this site.", "Subscribe to our newsletter!", "Accept all", "Sign up for free",
            "Wir verwenden Cookies.", "Nous utilisons des cookies.", "Utilizamos cookies.", "Please enable JavaScript.")
_LEGAL = ("All rights reserved.", "© 2021", "Privacy policy", "Impressum", "Terms of use", "Alle Rechte vorbehalten.",
          "Tous droits réservés.", "Aviso legal", "Powered by")
_REPLIES = ("Reply", "Great post!", "I disagree", "says:", "2 days ago", "Antworten", "Répondre", "Responder", "Like")

# Kinds of surroundings with the tags and names that announce them.
_AROUND = {
    "menu": ("nav", "div.menu", "div.navbar", "ul.nav", "div.breadcrumbs", "div.main-navigation", "div#menu"),
    "header": ("header", "div.header", "div#masthead", "div.site-header", "div.topbar", "div.banner"),
    "footer": ("footer", "div.footer", "div#footer", "div.site-footer", "div.copyright", "div#colophon"),
    "side": ("aside", "div.sidebar", "div.widget", "div.related", "div.recommended", "aside.sidebar", "div#secondary", "div.teaser"),
    "advert": ("div.ad", "div.ads", "div.advert", "div.sponsored", "aside.promo", "div.advertisement", "ins.adsbygoogle", "section.promo"),
    "notice": ("div.cookie", "div.notice", "div.alert", "div.consent-banner", "div.newsletter", "div.popup", "div.cookie-notice", "section.notice"),
    "comments": ("div.comments", "section.comments", "div#comments", "ol.comment-list", "div.comment", "section#disqus_thread", "div.reader-comments", "div.replies"),
    "form": ("form", "form.search", "form.login", "form.subscribe"),
}
_ARTICLE = ("article", "main", "div.content", "div.article", "div.post", "div.entry-content", "div#content", "section.story",
            "article.post", "div.article-body", "main.content", "div.text")
_PLAIN = ("div", "div.c12", "section", "div.wrap", "div.row", "div.box", "div.x-block")


def compose_page(draw: np.random.Generator) -> tuple[str, set[str]]:
    """A page and the texts of its article's blocks."""
    article: set[str] = set()

    def pick(some):
        return some[draw.integers(len(some))]

    def word() -> str:
        return "".join(pick(_SYLLABLES) for _ in range(draw.integers(1, 5)))

    # Some pages hold poor text: symbols after every word, or one word over and over.
    style = draw.random()

    def sentence(most: int = 18) -> str:
        words = [word() for _ in range(draw.integers(1, most))]
        if style < 0.1:
            words = [w + pick(("***", "###", "$$$", "&amp;", "!!")) for w in words]
        elif style < 0.15:
            words = words[:1] * len(words)
        text = " ".join(words)
        return text[:1].upper() + text[1:] + pick((".", ".", ".", "!", "?"))

    def prose(most: int = 7) -> str:
        return " ".join(sentence() for _ in range(draw.integers(1, most)))

    def wrap(layout: str, inner: str) -> str:
        tag = layout.replace("#", ".").split(".")[0]
        name = layout[len(tag) + 1:]
        kind = "" if not name else f' id="{name}"' if "#" in layout else f' class="{name}"'
        return f"<{tag}{kind}>{inner}" + ("" if tag in ("p", "li") and draw.random() < 0.2 else f"</{tag}>")

    def links(words) -> str:
        items = [f'<a href="/{word()}">{pick(words) if draw.random() < 0.5 else word()}</a>' for _ in range(draw.integers(2, 9))]
        return wrap("ul", "".join(wrap("li", i) for i in items)) if draw.random() < 0.7 else " | ".join(items)

    def around(kind: str) -> str:
        layout = pick(_AROUND[kind]) if draw.random() < 0.92 else pick(_PLAIN)
        if kind == "menu":
            inner = links(_MENU)
        elif kind == "header":
            inner = wrap(pick(("h1", "div", "p")), sentence(5)) + (links(_MENU) if draw.random() < 0.4 else "")
        elif kind == "footer":
            inner = wrap(pick(("p", "div")), f"{pick(_LEGAL)} {word()}") if draw.random() < 0.5 else \
                f"&copy; {word()}.com &middot; {prose(3)}"
        elif kind == "comments":
            inner = "".join(wrap(pick(("div", "li", "p", "article.comment")), wrap("p", prose(3) if draw.random() < 0.7 else pick(_REPLIES)))
                            for _ in range(draw.integers(1, 5)))
        elif kind == "form":
            inner = f"<label>{sentence(4)}</label><input name=q><button>{pick(_MENU)}</button>"
        elif kind == "notice":
            inner = wrap(pick(("p", "div")), pick(_NOTICES) if draw.random() < 0.5 else prose(3))
        else:
            inner = "".join(wrap(pick(("p", "div", "h3", "li")), prose(3)) for _ in range(draw.integers(1, 4))) \
                if draw.random() < 0.6 else prose(3)
        return wrap(layout, inner)

    def body_text(text: str) -> str:
        article.add(" ".join(text.replace("&amp;", "&").split()))
        return text.replace(" ", "\n  ", 1) if draw.random() < 0.1 else text

    def own_block() -> str:
        kind = draw.random()
        if kind < 0.72:
            text = body_text(prose())
            if draw.random() < 0.15:
                return f"<p><b>{text}<br>"
            if draw.random() < 0.15:
                first, _, rest = text.partition(" ")
                return wrap("p", f'<a href="/{word()}">{first}</a> {rest}' if rest else first)
            return wrap("p", text)
        if kind < 0.82:
            return wrap(pick(("h2", "h3")), body_text(sentence(6)))
        if kind < 0.9:
            return wrap(pick(("ul", "ol")), "".join(wrap("li", body_text(sentence(9))) for _ in range(draw.integers(1, 5))))
        if kind < 0.95:
            return wrap("blockquote", wrap("p", body_text(prose(3))))
        return "<table>" + "".join("<tr>" + "".join(wrap("td", body_text(sentence(4))) for _ in range(3)) + "</tr>"
                                   for _ in range(draw.integers(1, 4))) + "</table>"

    inner = wrap("h1", body_text(sentence(12))) if draw.random() < 0.85 else ""
    for _ in range(draw.integers(1, 14)):
        inner += own_block()
        if draw.random() < 0.12:
            inner += around(pick(("advert", "side", "notice", "form")))
    if draw.random() < 0.15:
        inner += around("comments")
    before = [around(k) for k in ("notice", "header", "menu", "advert", "side", "form") if draw.random() < 0.45]
    after = [around(k) for k in ("side", "advert", "comments", "notice", "menu", "footer") if draw.random() < 0.45]
    main = wrap(pick(_ARTICLE) if draw.random() < 0.85 else pick(_PLAIN), inner)
    if draw.random() < 0.3:
        main = wrap(pick(("main", "div.container", "div#page", "div.wrapper")), main + "".join(after[:1]))
        after = after[1:]
    return "<html><head><title>t</title></head><body>" + "".join(before) + main + "".join(after) + "</body></html>", article
