"""Wrappers of web pages: for every host, one expression without alternatives that all its pages fit.

A page is a tree of block elements. Laying two trees over each other, elements with the same symbol
(tag and role) are the same part of the template. A part that one page lacks becomes optional, one
that follows itself repeated; parts that come in different orders form a repeated group. Text that
differs between pages makes a slot, text that never does belongs to the template.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*+(?<=/)>"
    r"|<(script|style|noscript|template|iframe|svg|select|textarea|title)(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-zA-Z][^>]*+>?"
    r"|[^<]++|<", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Where articles and their titles begin and forms end.
ARTICLE_STARTS = re.compile(r"<(?:article|main|h1)(?=[\s/>])", re.IGNORECASE)
FORM_ENDS = re.compile(r"</form(?=[\s/>])", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these ends the one before it in the same list, table or run of paragraphs.
ENDS_LIKE = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NOT_IN_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

ARTICLE = {"article", "main"}
APART_TAGS = set("head nav footer aside form button dialog menu".split())
HEADINGS = {"header"}  # of the page; an article's own header belongs to it
APART_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer login menu modal nav navbar navigation newsletter notice notices popup promo promotion recommended related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# A name of several words sets an element apart only if the others say no more than where or what kind of box it is.
BOX_WORDS = set(
    "area articles author bar block body bottom box button buttons container div even form global google header icons inner item items "
    "left link links list main mobile odd page post posts primary reader readers right secondary section site slot thread top user users wrap wrapper".split())
COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
WHOLE = {"html", "body", "main"}  # never apart
BOXES = {"div", "ul", "ol"}  # other elements often have ids made from the titles of their sections
TITLES = {"h1", "h2", "h3", "h4", "h5", "h6"}
MAX_DEPTH = 100

# A part that has the same text on so many different pages belongs to the template.
TEMPLATE_PAGES = 3

# A part is [optional, repeated, text, characters, characters in links, grouped, {symbol: part}, pages].
# Its text is None if it has none, the digest of its text if all pages agree, "*" if they differ.
# Its pages are digests of up to TEMPLATE_PAGES different pages that have it; copies of a page count once.
OPTIONAL, REPEATED, TEXT, SIZE, LINKED, GROUPED, PARTS, PAGES = range(8)
Part = list[Any]


def host_pattern() -> str:
    return r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


@lru_cache(maxsize=10_000)
def _apart_word(name: str) -> str:
    """The word by which a whole class name, id or role sets an element apart, or an empty text."""
    words = [word.lower() for word in WORD.findall(name)]
    return next((word for word in words if word in APART_WORDS), "") if (APART_WORDS | BOX_WORDS).issuperset(words) else ""


def _symbol(tag: str, attributes: str) -> str:
    """The tag, with the word of its class, id or role that sets it apart from an article, if any.

    An article element is apart only as a single comment. Ids count on plain boxes, and on other
    elements but titles if they name comments.
    """
    if not attributes or tag in WHOLE:
        return tag
    for attribute, *values in NAMES.findall(attributes):
        for word in filter(None, map(_apart_word, "".join(values).split())):
            if tag == "article":
                counts = word == "comment"
            else:
                counts = attribute.lower() != "id" or tag in BOXES or word in COMMENT_WORDS and tag not in TITLES
            if counts:
                return f"{tag}:{word}"
    return tag


def _forms_around_articles(page: str) -> Callable[[int], bool]:
    """Whether the form that begins at a place holds an article or its title, as where one form is the whole page."""
    places = lru_cache(maxsize=None)(lambda pattern: [found.start() for found in pattern.finditer(page)])

    def holds(begin: int) -> bool:
        article, end = (bisect(places(pattern), begin) for pattern in (ARTICLE_STARTS, FORM_ENDS))
        starts, ends = places(ARTICLE_STARTS)[article:][:1], places(FORM_ENDS)[end:][:1]
        return bool(starts) and (not ends or starts < ends)

    return holds


def events(page: str) -> Iterator[tuple[str, str]]:
    """("open", symbol), ("close", ""), ("text", text), ("break", ""), ("link", "1" or "") in page order.

    Scripts, styles, titles and comments are left out and unclosed elements are closed as browsers
    do. Elements deeper than MAX_DEPTH count as part of the one around them; those that are apart
    from an article begin with ("hide", "") and end with ("show", "") there. A form around an
    article is a plain box.
    """
    stack: list[str] = []
    held: Counter[str] = Counter()  # how often each tag is on the stack
    concealed: list[bool] = []  # for each element deeper than MAX_DEPTH
    around_article = _forms_around_articles(page)

    def pop() -> tuple[str, str]:
        held[stack.pop()] -= 1
        if len(stack) < MAX_DEPTH:
            return "close", ""
        return ("show" if concealed.pop() else "break"), ""

    for token in TOKEN.finditer(page):
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if not tag:
            if token[0][0] != "<" or token[0] == "<":
                yield "text", html.unescape(token[0])
        elif tag == "a":
            yield "link", "" if closing else "1"
        elif tag in INLINE and not (held[tag] or ":" in _symbol(tag, attributes)):
            continue
        elif tag in EMPTY:
            yield "break", ""
        elif closing:
            if held[tag]:
                while stack[-1] != tag:
                    yield pop()
                yield pop()
            else:
                yield "break", ""
        else:
            while stack and (stack[-1] in ENDS_LIKE.get(tag, ()) or stack[-1] == "p" and tag in NOT_IN_P):
                yield pop()
            symbol = "div" if tag == "form" and around_article(token.start()) else _symbol(tag, attributes)
            if len(stack) < MAX_DEPTH:
                yield "open", symbol
            else:
                concealed.append(_apart(symbol, True))
                yield ("hide" if concealed[-1] else "break"), ""
            stack.append(tag)
            held[tag] += 1
    while stack:
        yield pop()


def _new_part(pages: list[str]) -> Part:
    return [False, False, None, 0, 0, False, {}, pages]


def _digest(pieces: list[str]) -> str | None:
    text = " ".join("".join(pieces).split())
    return hashlib.md5(text.encode()).hexdigest()[:12] if text else None


def page_wrapper(page: str) -> Part:
    """The tree of one page; an element that comes again in its parent is laid over the first.

    Pages are told apart by their text outside links and parts set apart, so copies of an article
    under changing menus are one page.
    """
    pages: list[str] = []  # shared by all parts, filled when the text is known
    own: list[str] = []
    hidden = 0
    root = _new_part(pages)
    stack: list[Part] = [root]
    orders: list[list[str]] = [[]]
    texts: list[list[str]] = [[]]
    linked = False
    for kind, value in events(page):
        if kind == "open":
            hidden += bool(hidden) or _apart(value, False)
            stack.append(_new_part(pages))
            orders[-1].append(value)
            orders.append([])
            texts.append([])
        elif kind == "close":
            hidden -= bool(hidden)
            part = stack.pop()
            orders.pop()
            part[TEXT] = _digest(texts.pop())
            above, symbol = stack[-1][PARTS], orders[-1][-1]
            if symbol in above:
                stack[-1][GROUPED] |= orders[-1][-2] != symbol
                repeated = merge(above[symbol], part)
                repeated[REPEATED] = True
                above[symbol] = repeated
            else:
                above[symbol] = part
        elif kind in ("hide", "show"):
            hidden += 1 if kind == "hide" else -1
        elif kind == "link":
            linked = bool(value)
        elif kind == "text":
            texts[-1].append(value)
            stack[-1][SIZE] += len(value.strip())
            stack[-1][LINKED] += len(value.strip()) if linked else 0
            if not hidden and not linked:
                own.append(value)
    root[TEXT] = _digest(texts[0])
    pages.append(_digest(own) or "")
    return root


def _pages(a: list[str], b: list[str]) -> list[str]:
    return a if a is b or len(a) >= TEMPLATE_PAGES else [*a, *(page for page in b if page not in a)][:TEMPLATE_PAGES]


def merge(a: Part, b: Part) -> Part:
    """The smallest such expression that fits what a and b fit."""
    common = [symbol for symbol in a[PARTS] if symbol in b[PARTS]]
    reordered = common != [symbol for symbol in b[PARTS] if symbol in a[PARTS]]
    parts = {}
    for symbol in [*a[PARTS], *(s for s in b[PARTS] if s not in a[PARTS])]:
        one, other = a[PARTS].get(symbol), b[PARTS].get(symbol)
        parts[symbol] = merge(one, other) if one and other else [True, *(one or other)[1:]]
    text = a[TEXT] if a[TEXT] == b[TEXT] else "*"
    return [a[OPTIONAL] or b[OPTIONAL], a[REPEATED] or b[REPEATED], text, a[SIZE] + b[SIZE], a[LINKED] + b[LINKED],
            a[GROUPED] or b[GROUPED] or reordered, parts, _pages(a[PAGES], b[PAGES])]


def expression(part: Part) -> str:
    """The wrapper in the notation of regular expressions; #text is a slot."""
    inside = ["#text"] * (part[TEXT] == "*")
    for symbol, own in part[PARTS].items():
        inner = expression(own)
        inside.append(f"{symbol}({inner})" + ("*" if own[OPTIONAL] and own[REPEATED] else "?" * own[OPTIONAL] + "+" * own[REPEATED]))
    return f"({' '.join(inside)})+" if part[GROUPED] else " ".join(inside)


def _apart(symbol: str, in_article: bool) -> bool:
    return ":" in symbol or symbol in APART_TAGS or symbol in HEADINGS and not in_article


def article_tag(part: Part) -> str:
    """What marks the article below a part: an article element, else the main one, else nothing."""
    found = {tag for symbol, own in part[PARTS].items() if not _apart(symbol, False) for tag in (symbol, article_tag(own))}
    return next((tag for tag in ("article", "main") if tag in found), "")


def article_text(page: str, wrapper: Part) -> str:
    """The text of a page's article, its blocks joined by one space.

    Text that the host's template repeats never counts, nor do parts set apart by their tag or role.
    Where template and page mark the article by an element, all other text in it counts. On other
    pages parts that are mostly links are left out too.
    """
    marked = article_tag(wrapper) and article_tag(page_wrapper(page))
    out: list[str] = []
    parts: list[Part] = [wrapper]
    kept = [(not marked, False)]  # whether text counts here, whether an article is around
    hidden = 0
    for kind, value in events(page):
        if kind == "text":
            slot = parts[-1][TEXT] == "*" or len(parts[-1][PAGES]) < TEMPLATE_PAGES
            if not hidden and kept[-1][0] and slot and (marked or 2 * parts[-1][LINKED] < parts[-1][SIZE]):
                out.append(value)
            continue
        if kind != "link":
            out.append(" ")
        if kind == "open":
            parts.append(parts[-1][PARTS].get(value) or _new_part([]))
            inside = kept[-1][1] or value in ARTICLE
            hidden += bool(hidden) or _apart(value, inside)
            kept.append((kept[-1][0] or value == marked, inside))
        elif kind in ("hide", "show"):
            hidden += 1 if kind == "hide" else -1
        elif kind == "close":
            parts.pop()
            kept.pop()
            hidden -= bool(hidden)
    return " ".join("".join(out).split())


def dump(wrapper: Part) -> str:
    return json.dumps(wrapper, separators=(",", ":"))


def load(text: str) -> Part:
    return json.loads(text)
