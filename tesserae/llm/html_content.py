"""Main text of web pages by wrapper induction.

The pages of a host share a template.  Their DOM trees are aligned by simple tree matching and
merged into one tree per host: a node that recurs with the same text on pages that differ belongs to the
template, a node whose text varies or that only one page has is content.  The wrapper of a host is the
tree of its recurring nodes; applied to a page it leaves the article.  Names of elements and classes that never hold an
article's text, such as ``nav``, are left out before.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.llm.tables import cut_lineage, free_name
from tesserae.llm.url_filter import host

_TOKEN = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
#: The rest of a tag; values in quotes may hold any character.
_REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style title textarea noscript iframe template svg math select".split())
_BLOCK = set("""html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot
th thead tr ul""".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
#: Elements that never hold the article's own text.
_OUTSIDE = set("""head nav header footer aside form button script style title noscript iframe template svg math select
textarea menu dialog object canvas""".split())
#: Words in class, id or role that tell the same; the second kind only where a name begins with it.
_MARKS = re.compile(r"""(?:^|[\s_-])(?:nav\w*|menu\w*|breadcrumbs?|header|footer|side-?bar|widget\w*|cookies?|consent|banner
|popup|modal|newsletter|subscribe|comments?|disqus|pagination|pager|complementary|contentinfo|navigation)(?=$|[\s_-])
|(?:^|\s)(?:ads?|advert\w*|sponsor\w*|promo\w*|notices?|share|sharing|social|related|replies|respond|login|search)(?=$|[\s_-])
""", re.I | re.X)
_INLINE = set("a abbr b big cite code del dfn em font i ins kbd label mark q s samp small span strong sub sup u var".split())
#: Elements of running text: names do not mark them, and inside an article they are content even where they recur.
_TEXT = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split()) | _INLINE
#: Elements may lie this deep in each other; what is deeper counts as if it stood beside.
_DEEPEST = 200


class Node:
    """An element: its name with class, its children, and pieces of text between them."""

    __slots__ = ("tag", "key", "outside", "parts")

    def __init__(self, tag: str, attributes: str = ""):
        names = " ".join(filter(None, (g for m in _NAMES.findall(attributes) for g in m))) if attributes else ""
        self.tag = tag
        self.key = f"{tag}.{re.sub(r'[0-9]+', '', names)}" if names else tag
        self.outside = tag in _OUTSIDE or bool(
            names and tag not in _TEXT and tag not in ("html", "body", "article", "main") and _MARKS.search(names))
        self.parts: list[Node | str] = []

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def parse(page: str) -> Node:
    """The element tree of a page, forgiving about missing and surplus end tags, in one pass."""
    root = Node("#page")
    stack, at, text_from, opened = [root], 0, 0, Counter()
    last, quotes = page.rfind(">"), True

    def close(above: int) -> None:
        for node in stack[above:]:
            opened[node.tag] -= 1
        del stack[above:]

    while m := _TOKEN.search(page, at):
        comment = m[0] == "<!--"
        if m.start() > last and not comment:
            break  # no tag ends any more
        if m.start() > text_from:
            stack[-1].parts.append(_plain(page[text_from:m.start()]))
        if comment:
            end = page.find("-->", m.end())
            at = text_from = end + 3 if end >= 0 else len(page)
            continue
        rest = _REST.match(page, m.end()) if quotes else None
        quotes = rest is not None  # from an open quote on, quotes mean nothing
        end = rest.end() if rest else page.find(">", m.end()) + 1
        attributes, at = page[m.end():end - 1], end
        text_from = at
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if opened[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        closes = {"p"} if tag in _BLOCK else _CLOSES.get(tag, ())
        closes = closes | _CLOSES[tag] if tag in _CLOSES and tag in _BLOCK else closes
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in closes:
                close(i)
            elif stack[i].tag in _BLOCK:
                break
        node = Node(tag, attributes)
        stack[-1].parts.append(node)
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = text_from = end.end() if end else len(page)
        elif tag not in _VOID and not attributes.endswith("/") and len(stack) < _DEEPEST:
            stack.append(node)
            opened[tag] += 1
    if text_from < len(page):
        stack[-1].parts.append(_plain(page[text_from:]))
    return root


def _plain(text: str) -> str:
    return entities.unescape(text) if "&" in text else text


# A template node is [key, text, children, low, high]: text is a digest while it is the same on all pages, "" if
# there is none, and None once it varies; low and high are the smallest and largest digest of the pages that have
# the node.  They differ if different pages have it; copies of a page have one digest.  Neighbouring elements of one kind are merged into one.

def _digest(node: Node) -> str:
    own = " ".join(" ".join(p for p in node.parts if isinstance(p, str)).split())
    return xxhash.xxh3_64_hexdigest(own) if own else ""


def _page_digest(root: Node) -> str:
    """A digest of all text of a page."""
    state, todo = xxhash.xxh3_64(), [root]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            state.update(part.strip() + "\n")
        else:
            todo += part.parts
    return state.hexdigest()


def template(node: Node, page: str = "") -> list:
    """The template of a single page with the digest ``page``."""
    children: list = []
    for child in node.children():
        made = template(child, page)
        if children and children[-1][0] == made[0]:
            children[-1] = merge(children[-1], made, _both)
        else:
            children.append(made)
    return [node.key, _digest(node), children, page, page]


def _match(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the size of the largest ordered match of two trees, and its pairs of children."""
    if a[0] != b[0]:
        return 0, []
    rows, columns = a[2], b[2]
    if [x[0] for x in rows] == [x[0] for x in columns] and len({x[0] for x in rows}) == len(rows):
        return 1 + len(rows), [(i, i) for i in range(len(rows))]
    size = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    pair = {}
    for i, x in enumerate(rows):
        for j, y in enumerate(columns):
            pair[i, j] = _match(x, y)[0]
            size[i + 1][j + 1] = max(size[i][j + 1], size[i + 1][j], size[i][j] + pair[i, j])
    i, j, pairs = len(rows), len(columns), []
    while i and j:
        if pair[i - 1, j - 1] and size[i][j] == size[i - 1][j - 1] + pair[i - 1, j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif size[i][j] == size[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return 1 + size[-1][-1], pairs[::-1]


def _both(one: str, two: str) -> str:
    """The text of two neighbouring elements of a page that become one node."""
    return xxhash.xxh3_64_hexdigest(one + "\n" + two) if one or two else ""


def _same(one: str | None, two: str | None) -> str | None:
    """The text of a node on different pages: none once it varies."""
    return one if one == two else None


def merge(a: list, b: list, text: Callable = _same) -> list:
    """Align two trees with the same root; children without a partner are kept in their place."""
    children, i, j = [], 0, 0
    for x, y in [*_match(a, b)[1], (len(a[2]), len(b[2]))]:
        children += a[2][i:x] + [c for c in b[2][j:y] if c[0] not in {k[0] for k in a[2][i:x]}]
        if x < len(a[2]):
            children.append(merge(a[2][x], b[2][y], text))
        i, j = x + 1, y + 1
    return [a[0], text(a[1], b[1]), children, min(a[3], b[3]), max(a[4], b[4])]


def _fold(trees: Iterator[tuple[str, list]]) -> dict[str, list]:
    """Merge the templates of each host."""
    held: dict[str, list] = {}
    for name, tree in trees:
        known = held.get(name, tree)
        held[name] = known if known == tree else merge(known, tree)
    return held


def _recurring(tree: list) -> list:
    """The part of a template that different pages have."""
    return [*tree[:2], [_recurring(c) for c in tree[2] if c[3] != c[4]], *tree[3:]]


def induce(pages: DataFrame, url: str = "url", html: str = "html", salts: int = 16) -> DataFrame:
    """``(host, wrapper)``: the recurring nodes of each host's pages, as JSON.

    Tasks merge the pages they read first, so that a large host arrives as a few templates per task,
    which are merged in two steps.
    """
    schema = "host string, wrapper string"

    def rows(held: dict[str, list]) -> dict[str, list[str]]:
        return {"host": list(held), "wrapper": [json.dumps(t) for t in held.values()]}

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = ((h, parse(t)) for h, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if t)
            yield pa.RecordBatch.from_pydict(rows(_fold((h, template(r, _page_digest(r))) for h, r in roots)),
                                             schema=pa.schema([("host", pa.string()), ("wrapper", pa.string())]))

    def again(finish: Callable[[list], list]):
        def run(table: pa.Table) -> pa.Table:
            held = _fold(zip(table["host"].to_pylist(), map(json.loads, table["wrapper"].to_pylist())))
            return pa.table(rows({h: finish(t) for h, t in held.items()}))
        return run

    partial = pages.select(host(F.col(url)).alias("host"), html).mapInArrow(first, schema)
    partial = partial.withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(salts)))
    merged = partial.groupBy("host", "salt").applyInArrow(again(lambda tree: tree), schema)
    return merged.groupBy("host").applyInArrow(again(_recurring), schema)


def _blocks(node: Node, tree: list | None, article: bool) -> Iterator[str | None]:
    """Text pieces of a page's content in order; None stands for the border of a block.

    ``tree`` is the template node of ``node``.  Parts that recur with the same text belong to the template, but inside an
    ``article`` running text does not.
    """
    known = {c[0]: c for c in tree[2]} if tree else {}
    for part in node.parts:
        if isinstance(part, str):
            yield part
            continue
        if part.tag == "br":
            yield " "
            continue
        inner = known.get(part.key)
        if part.outside or (part.tag not in (_TEXT if article else ("h1",)) and inner and _constant(inner)):
            yield None
            continue
        block = part.tag in _BLOCK
        if block:
            yield None
        yield from _blocks(part, inner, article)
        if block:
            yield None


def _constant(tree: list) -> bool:
    """Whether several pages have a node, with the same text in it and in all below it, and there is some."""
    texts, todo = [], [tree]
    while todo:
        node = todo.pop()
        texts.append(node[1])
        todo += node[2]
    return tree[3] != tree[4] and None not in texts and any(texts)


def _article(node: Node, tree: list | None) -> list[tuple[Node, list | None]]:
    """The outermost article or main elements with their template nodes; without any, the page itself."""
    found, todo = [], [(node, tree)]
    while todo:
        at, known = todo.pop()
        inner = {c[0]: c for c in known[2]} if known else {}
        for child in reversed(at.children()):
            if child.tag in ("article", "main"):
                found.append((child, inner.get(child.key)))
            elif not child.outside:
                todo.append((child, inner.get(child.key)))
    return found


def _document_order(page: Node, tops: list[tuple[Node, list | None]]) -> list[tuple[Node, list | None]]:
    place, todo = {}, [page]
    while todo:
        at = todo.pop()
        place[id(at)] = len(place)
        todo += reversed(at.children())
    return sorted(tops, key=lambda t: place[id(t[0])])


def main_text(page: str, wrapper: list | None = None) -> str:
    """The article of a page: its blocks in order, one per line, white space inside a block as one space."""
    root = parse(page)
    tops = _article(root, wrapper)
    lines, pieces = [], []
    for top, tree in _document_order(root, tops) if len(tops) > 1 else tops or [(root, wrapper)]:
        for piece in [*_blocks(top, tree, bool(tops)), None]:
            if piece is not None:
                pieces.append(piece)
            elif pieces:
                line = " ".join("".join(pieces).split())
                lines += [line] if line else []
                pieces = []
    return "\n".join(lines)


def extract(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with its main text in a column ``text`` (an existing one is replaced), html left out.

    Null and empty pages, and pages without content, have an empty text.  Pages without a host
    share one wrapper.  Repeated rows give repeated rows.
    """
    name, known = free_name(pages, "_host"), free_name(pages, "_wrapper")
    wrappers = cut_lineage(induce(pages, url, html)).select(F.col("host").alias(name), F.col("wrapper").alias(known))

    @F.pandas_udf("string")
    def text(texts, trees):
        memo = {}
        out = []
        for page, tree in zip(texts, trees):
            if tree is not None and tree not in memo:
                memo[tree] = json.loads(tree)
            out.append(main_text(page, memo.get(tree)) if page else "")
        return texts.__class__(out, dtype=object)

    joined = pages.withColumn(name, host(F.col(url))).join(wrappers, name, "left")
    kept = [c for c in pages.columns if c not in (html, "text")]
    return joined.select(*kept, text(F.col(html), F.col(known)).alias("text"))
