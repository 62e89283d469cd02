"""The main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks.  A classifier of tags, class names and wording gives every
block a cost for each label.  These costs are the capacities to the two terminals of a graph
whose other edges join neighbouring blocks and blocks of the same DOM container, so that labels
change only where the evidence is worth it.  The maximum flow finds the cheapest labelling.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
_SILENT = "script|style|noscript|template|textarea|iframe|object|select|title"
#: Tags that end a drawing whose own end tag is missing, as in browsers.
_AFTER_DRAWING = ("/p|b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li|listing|menu|meta|nobr|ol|p|pre|"
                  "ruby|s|small|span|strong|strike|sub|sup|table|tt|u|ul|var")
#: The rest of a tag.  A quote opens a value only right after the equals sign.
_REST = r"""(?:=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)|[^>])*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){_REST}>"
    rf"(?:(?<=/>)|.*?(?:</svg\s*+>|(?=<(?:{_AFTER_DRAWING})[\s/>])|\Z))"
    rf"|<(?P<silent>{_SILENT})\b{_REST}>.*?(?:</(?P=silent)\s*+>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>{_REST})>|<[!?/][^>]*+>",
    re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"'][^\s>]*))?""")
#: Elements that hold blocks, elements that are blocks, and elements with no end tag.
_CONTAINERS = set("html head body main article section div nav header footer aside form ul ol dl table tbody thead tfoot "
                  "tr blockquote figure dialog details fieldset menu address button label".split())
_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre figcaption summary hr br caption legend option center".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Evidence for content (above 0) or boilerplate (below 0) from elements around a block.
_BY_ELEMENT = {"article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "head": -20.0,
               "dialog": -9.0, "button": -9.0, "menu": -9.0, "label": -5.0, "fieldset": -5.0}
_BOILERPLATE = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
                   "consent gdpr notice notices alert popup modal overlay sidebar menu navbar nav navigation breadcrumb "
                   "breadcrumbs footer masthead topbar toolbar comment comments reply replies disqus share sharing social "
                   "related recommended newsletter subscribe subscription signup login widget pagination pager tags "
                   "copyright disclaimer contentinfo complementary search skip".split())
_CONTENT = set("article content entry story post body main text".split())
#: Elements that hold a whole page or article.
_WHOLE = set("html body main article".split())
_JOINED, _APART, _TOGETHER = 1.5, 0.1, 0.5  # smoothness between neighbours of one container and of two, and towards the container


@dataclass
class Block:
    text: str
    evidence: float
    container: int


def _evidence_of(name: str, attributes: str, inside_article: bool) -> float:
    """What an element's name, classes, id, role and visibility say about the text in it."""
    found = _BY_ELEMENT.get(name, 0.0)
    if name in ("header", "article") and inside_article:
        found = 0.0
    elif name == "header":
        found = -9.0
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return -20.0
        if key in ("class", "id", "role"):
            names = [set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", x).lower())) for x in value.split()]
            if name in _WHOLE:  # names such as comments-open or no-sidebar tell of the page, not of this text
                names = [x for x in names if x <= _BOILERPLATE | _CONTENT]
            words = set().union(*names)
            if words & _BOILERPLATE:
                found -= 9.0
            elif words & _CONTENT:
                found += 2.0
    return found


def blocks(page: str) -> tuple[list[Block], list[int]]:
    """The text blocks of a page in order, and each container's parent.

    A missing end tag is made up for by the end of an element around it.  White space in a block
    becomes one space; character references are decoded.
    """
    found: list[Block] = []
    parents, stack = [-1], [("", 0.0, 0)]  # open containers: name, evidence so far, number
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    own: tuple[float, int] | None = None  # evidence and number of a block element that tells of itself

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            share = min(1.0, linked / len(text))
            words = text.count(" ") + 1
            wording = min(words, 40) / 20 + 0.5 * (text[-1] in ".!?:;\"”»…") - 3.0 * share * (share > 0.5)
            found.append(Block(text, stack[-1][1] + wording + (own[0] if own else 0.0), own[1] if own else stack[-1][2]))
        linked = 0

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at: m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "a":
            in_link = not m["close"]
        elif name in _BLOCKS:
            close()
            if name not in _VOID:
                told = 0.0 if m["close"] else _evidence_of(name, m["attributes"], True)
                own = (told, len(parents)) if told else None
                if own:
                    parents.append(stack[-1][2])
        elif name in _CONTAINERS:
            close()
            in_link, own = False, None
            if m["close"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                del stack[depth or len(stack):]
            elif name not in _VOID:
                if name == "body" and stack[-1][0] == "head":
                    stack.pop()
                article = any(x[0] == "article" for x in stack)
                parents.append(stack[-1][2])
                stack.append((name, stack[-1][1] + _evidence_of(name, m["attributes"], article), len(parents) - 1))
    parts.append(page[at:])
    close()
    return found, parents


def least_cut(content: list[float], boilerplate: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes the cheapest labelling calls content.

    A node pays ``boilerplate`` if labelled so and ``content`` otherwise; an edge pays if its
    ends differ.  Fills all shortest paths at a time (Dinic's method); ties go to boilerplate.
    """
    n = len(content)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        room[a][b] = room[a].get(b, 0.0) + there
        room[b][a] = room[b].get(a, 0.0) + back

    for i in range(n):
        through = min(content[i], boilerplate[i])  # flows at once from terminal to terminal
        join(source, i, boilerplate[i] - through, 0.0)
        join(i, sink, content[i] - through, 0.0)
    for a, b, cost in edges:
        join(a, b, cost, cost)
    nexts = [list(x) for x in room]
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [i in level for i in range(n)]
        at, path = [0] * (n + 2), [source]
        while path:  # all shortest paths in one sweep
            a = path[-1]
            if a == sink:
                flow = min(room[x][y] for x, y in zip(path, path[1:]))
                full = len(path)
                for k in range(len(path) - 1, 0, -1):
                    room[path[k - 1]][path[k]] -= flow
                    room[path[k]][path[k - 1]] += flow
                    if room[path[k - 1]][path[k]] <= 1e-9:
                        full = k
                del path[full:]
                continue
            while at[a] < len(nexts[a]) and not (level.get(nexts[a][at[a]]) == level[a] + 1 and room[a][nexts[a][at[a]]] > 1e-9):
                at[a] += 1
            if at[a] < len(nexts[a]):
                path.append(nexts[a][at[a]])
            else:
                path.pop()
                if path:
                    at[path[-1]] += 1


def main_text(page: str | None) -> str:
    """The text of a page's article, its blocks joined by a space; empty for NULL."""
    found, parents = blocks(page or "")
    if not found:
        return ""
    n = len(found)
    used: dict[int, int] = {}
    edges = []
    for i, block in enumerate(found):
        home = used.setdefault(block.container, n + len(used))
        edges.append((i, home, _TOGETHER))
        if i and found[i - 1].container == block.container:
            edges.append((i - 1, i, _JOINED))
        elif i:
            edges.append((i - 1, i, _APART))
    for container, home in list(used.items()):
        if parents[container] in used:
            edges.append((home, used[parents[container]], _APART))
    extra = [0.0] * len(used)
    content = [max(0.0, -b.evidence) for b in found] + extra
    boilerplate = [max(0.0, b.evidence) for b in found] + extra
    keep = least_cut(content, boilerplate, edges)
    return " ".join(b.text for b, kept in zip(found, keep) if kept)


def extract_text(page: Column) -> Column:
    """``main_text`` of an HTML column."""

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in pages], pa.string())

    return F.arrow_udf(run, "string")(page)
