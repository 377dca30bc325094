"""The main text of web pages, found with wrappers learned per host and layout.

Pages of one layout of a host are filled from a template. Texts that stand on
nearly all of these pages belong to the template; they are counted over every
page. The trees of some of the pages are aligned by simple tree matching to find
the slots whose text varies, which hold content. The wrapper names the element
that holds most of the varying text, and the template's texts. Elements that
state another purpose (menus, forms, comments, adverts and the like) are never
content.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.llm import words as W
from pedalflow.llm.scratch import saved
from pedalflow.llm.url_templates import host_of
from pedalflow.storage import read_input

#: Pages of each layout, by least hash of page_id, whose trees are aligned to find where the content lies.
ALIGNED_PAGES = 8

#: Share of a layout's pages, and least number of them, on which a text must stand to count as template.
TEMPLATE_SHARE, LEAST_PAGES = 0.9, 5

#: Levels of a tree whose element names tell layouts apart, and levels that are aligned.
FRAME_LEVELS, ALIGNED_LEVELS = 3, 200

#: Share of the varying text that the content element holds at least.
CONTENT_SHARE = 0.8

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)

#: Elements that do not interrupt a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements, and names in class, id or role, that state a purpose other than content.
OTHER_ELEMENTS = frozenset("nav aside footer form button select dialog menu head".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent "
    "cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices overlay pagination popup "
    "promo promotion related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "complementary contentinfo alert".split())
COMMENT_NAMES = frozenset("comment comments commentlist disqus respond".split())
CONTENT_ELEMENTS = frozenset(("article", "main"))

#: Words that may stand beside one of OTHER_NAMES, as in site-footer; has-sidebar and related-work name something else.
FORM_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content footer form global group header icons inner items "
    "left links list main media mobile outer page post posts primary right secondary section site slot thread top unit wrap "
    "wrapper".split())

#: Elements of running text, which say nothing about a page's layout.
_TEXT_ELEMENTS = frozenset("p ul ol li dl dt dd table tbody thead tr td th blockquote pre figure figcaption hr h1 h2 h3 h4 h5 h6".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements that end when another of their kind, or of the same group, begins.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                            "pre section table ul".split())


class Node:
    """An element with its label, the text blocks directly in it and its child elements, in page order."""

    __slots__ = ("label", "name", "parts", "other", "comments")

    def __init__(self, name: str, label: str, other: bool):
        self.name, self.label, self.other, self.parts, self.comments = name, label, other, [], False

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def _words_of_purpose(name: str) -> set[str]:
    """The words by which a class, id or role states a purpose other than content."""
    words = {w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if w}
    return words & OTHER_NAMES if words <= OTHER_NAMES | FORM_WORDS else set()


def _hidden(values: dict[str, str]) -> bool:
    # Text that is hidden until found is a folded part of the page.
    return (values.get("hidden", "until-found").lower() != "until-found" or values.get("aria-hidden", "").strip().lower() == "true"
            or bool(_NOT_DISPLAYED.search(values.get("style", ""))))


def _opened(name: str, attributes: str, inside_content: bool) -> Node:
    other = name in OTHER_ELEMENTS or name == "header" and not inside_content
    if not attributes or name in ("body", "html"):
        return Node(name, name, other)
    values: dict[str, str] = {}
    for key, a, b, c in _ATTRIBUTE.findall(attributes):
        values.setdefault(key.lower(), a or b or c)
    names = [a or b or c for _, a, b, c in _NAMED.findall(attributes)]
    # The id of a heading repeats its text.
    stated = [n for key in ("class", "id", "role") if key != "id" or name not in HEADINGS for n in values.get(key, "").split()]
    words = set().union(*map(_words_of_purpose, stated)) if name not in CONTENT_ELEMENTS else set()
    node = Node(name, f"{name}.{names[0]}" if names else name, other or bool(words) or _hidden(values))
    node.comments = not words.isdisjoint(COMMENT_NAMES)
    return node


def _keep_wrappers(root: Node) -> None:
    """Count elements as content after all if they wrap the page's only article or nearly all of its paragraphs."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node.name in CONTENT_ELEMENTS:
            return
        stack += [c for c in node.children() if not c.other]
    # Every node after its parent, with the text of its paragraphs and whether it holds an article.
    nodes, parents = [root], [0]
    for k, node in enumerate(nodes):
        children = node.children()
        nodes += children
        parents += [k] * len(children)
    amounts = [len(_own_text(n)) if n.name == "p" else 0 for n in nodes]
    marked = [n.name in CONTENT_ELEMENTS for n in nodes]
    for k in range(len(nodes) - 1, 0, -1):
        amounts[parents[k]] += amounts[k]
        marked[parents[k]] |= marked[k]
    kept = {0}
    for k in range(1, len(nodes)):
        node = nodes[k]
        if parents[k] in kept and not node.comments and amounts[k] and (
                amounts[k] >= CONTENT_SHARE * amounts[0] or marked[k] and 2 * amounts[k] > amounts[0]):
            node.other = False
            kept.add(k)


def parse_page(page: str) -> Node:
    """The tree of a page's block elements; unclosed and stray tags are accepted."""
    root = Node("", "", False)
    stack, line, at = [root], [], 0
    # Inline elements that state another purpose are on the stack; of plain ones inside them only the number is kept.
    inline: list[tuple[Node, Counter[str]]] = []

    def end_line() -> None:
        if line:
            text = " ".join(html.unescape("".join(line)).split())
            if text:
                stack[-1].parts.append(text)
            line.clear()

    def close(depth: int) -> None:
        end_line()
        while inline and inline[-1][0] in stack[depth:]:
            inline.pop()
        del stack[depth:]

    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            line.append(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in INLINE and (tag["close"] or not tag["attributes"] or not _opened(name, tag["attributes"], True).other):
            if inline and name not in VOID:
                node, plain = inline[-1]
                if not tag["close"]:
                    plain[name] += 1
                elif plain[name]:
                    plain[name] -= 1
                elif node.name == name:
                    close(stack.index(node))
            continue
        if name in VOID:
            line.append(" ")
            continue
        if tag["close"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), 0)
            if depth:
                close(depth)
            continue
        if stack[-1].name == "p" and name in _ENDS_PARAGRAPH or stack[-1].name in _ENDS.get(name, ()):
            close(len(stack) - 1)
        end_line()
        node = _opened(name, tag["attributes"], any(n.name in CONTENT_ELEMENTS for n in stack))
        stack[-1].parts.append(node)
        stack.append(node)
        if name in INLINE:
            inline.append((node, Counter()))
    line.append(page[at:])
    end_line()
    _keep_wrappers(root)
    return root


def _own_text(node: Node) -> str:
    return " ".join(p for p in node.parts if isinstance(p, str))


def outline(root: Node) -> list[dict]:
    """Every node in page order: its depth, label, and the checksum and length of its own text, without elements of another purpose."""
    rows, stack = [], [(0, root)]
    while stack:
        depth, node = stack.pop()
        text = _own_text(node)
        rows.append({"depth": depth, "label": node.label, "sum": zlib.crc32(text.encode()), "length": len(text)})
        stack += [(depth + 1, c) for c in reversed(node.children()) if not c.other]
    return rows


def layout(rows: list[dict]) -> int:
    """A number for the frame of a page: its outer elements that hold others or have a name, numbers in names aside."""
    frame, path = set(), []
    for row, after in zip(rows, [*rows[1:], {"depth": 0}]):
        del path[row["depth"]:]
        path.append(re.sub(r"\d+", "", row["label"]))
        if row["depth"] <= FRAME_LEVELS and row["label"].partition(".")[0] not in _TEXT_ELEMENTS and (
                after["depth"] > row["depth"] or "." in row["label"]):
            frame.add("/".join(path))
    return zlib.crc32("\n".join(sorted(frame)).encode())


class Slot:
    """A node of a page's tree for alignment; `siblings` counts the siblings of one label that were put together in it."""

    __slots__ = ("label", "sum", "length", "children", "siblings")

    def __init__(self, label: str, checksum: int, length: int):
        self.label, self.sum, self.length, self.children, self.siblings = label, checksum, length, [], 1


def slots(rows: list[dict], template: set[int]) -> Slot:
    """The tree of an outline, in which siblings of one label are one slot unless their text belongs to the template.

    So a node has no more children than there are labels and texts of the
    template, however long the page is.
    """
    stack: list[tuple[Slot, dict[str, Slot]]] = [(Slot("", 0, 0), {})]
    for row in rows:
        if row["depth"] >= ALIGNED_LEVELS:
            continue
        del stack[row["depth"] + 1:]
        parent, known = stack[-1]
        slot = known.get(row["label"])
        if row["length"] and row["sum"] in template:
            slot = Slot(row["label"], row["sum"], 0)
            parent.children.append(slot)
            stack.append((slot, {}))
            continue
        if slot is None:
            slot = known[row["label"]] = Slot(row["label"], row["sum"], row["length"])
            parent.children.append(slot)
            below: dict[str, Slot] = {}
        else:
            slot.sum, slot.length, slot.siblings = slot.sum ^ row["sum"], slot.length + row["length"], slot.siblings + 1
            below = {c.label: c for c in slot.children if not (c.length == 0 and c.sum in template)}
        stack.append((slot, below))
    return stack[0][0]


def match_trees(a: Slot, b: Slot) -> tuple[int, list[tuple[Slot, Slot]]]:
    """Simple tree matching: the most nodes of two ordered trees that can be paired, and the pairs."""
    if a.label != b.label:
        return 0, []
    left, right = a.children, b.children
    scores = [[(0, None)] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left, 1):
        for j, y in enumerate(right, 1):
            best = max(scores[i - 1][j][0], scores[i][j - 1][0])
            size, pairs = match_trees(x, y)
            total = scores[i - 1][j - 1][0] + size
            scores[i][j] = (total, pairs) if size and total > best else (best, None)
    found, i, j = [(a, b)], len(left), len(right)
    while i and j:
        total, pairs = scores[i][j]
        if pairs:
            found += pairs
            i, j = i - 1, j - 1
        elif scores[i - 1][j][0] == total:
            i -= 1
        else:
            j -= 1
    return scores[-1][-1][0] + 1, found


def content_path(pages: list[list[dict]], template: set[int]) -> list[str]:
    """Align pages with the first of them: the labels that lead to the element with nearly all varying text."""
    first, *others = (slots(rows, template) for rows in pages)
    same: Counter[int] = Counter()
    for other in others:
        same.update(id(a) for a, b in match_trees(first, other)[1] if a.sum == b.sum)

    def varying(node: Slot) -> int:
        return sum(map(varying, node.children)) + (0 if others and same[id(node)] == len(others) else node.length)

    node, path = first, []
    total = varying(first)
    while total and node.children:
        node = max(node.children, key=varying)
        # Of several siblings none holds the text alone; a paragraph is no place of its own.
        if varying(node) < CONTENT_SHARE * total or node.siblings > 1 or node.label in ("p", "li"):
            break
        path.append(node.label)
    return path[1:]  # without the page itself


def _content(root: Node, path: list[str]) -> Node:
    """The main article or, in pages that mark none, the element that the wrapper names."""
    marked = []
    stack = [root]
    while stack:
        node = stack.pop()
        if node.name in CONTENT_ELEMENTS:
            marked.append(node)
        stack += [c for c in node.children() if not c.other]
    if marked:
        articles = [n for n in marked if n.name == "article"]
        return max(articles or marked, key=lambda n: sum(map(len, _blocks(n, ()))))
    node = root
    for label in path:
        node = next((c for c in node.children() if c.label == label and not c.other), node)
    return node


def _blocks(node: Node, template: frozenset[int] | tuple) -> Iterator[str]:
    stack = [iter(node.parts)]
    constant = bool(template) and zlib.crc32(_own_text(node).encode()) in template
    skip = [constant]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            skip.pop()
        elif isinstance(part, str):
            if not skip[-1]:
                yield part
        elif not part.other:
            stack.append(iter(part.parts))
            skip.append(bool(template) and zlib.crc32(_own_text(part).encode()) in template)


def extract(page: str, path: list[str] | None = None, template: list[int] | None = None) -> str:
    """The main text of a page by its host's wrapper, blocks joined by one space."""
    return " ".join(_blocks(_content(parse_page(page), path or []), frozenset(template or ())))


_OUTLINE = "array<struct<depth: int, label: string, sum: long, length: int>>"
_OUTLINE_TYPE = pa.list_(pa.struct([("depth", pa.int32()), ("label", pa.string()), ("sum", pa.int64()), ("length", pa.int32())]))


def _outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "html"):
            trees = [outline(parse_page(page or "")) for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("host"), part.column("rank"), pa.array(map(layout, trees), pa.int64()), pa.array(trees, _OUTLINE_TYPE)],
                ["host", "rank", "layout", "tree"])


def _with_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.select(["trees", "template"]).to_pylist()
        paths = [content_path([t["tree"] for t in row["trees"]], set(row["template"] or ())) for row in rows]
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("layout"), pa.array(paths, pa.list_(pa.string())),
                                          batch.column("template")], ["host", "layout", "path", "template"])


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of every host and layout: host, layout, path and template."""
    keys = ["host", "layout"]
    rank = F.struct(F.xxhash64("page_id").alias("hash"), "page_id", F.xxhash64("html").alias("page"))
    ranked = pages.select(F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"), rank.alias("rank"), "html")
    kind = ranked.schema["rank"].dataType.simpleString()
    trees = saved(ranked.mapInArrow(_outlined, f"host string, rank {kind}, layout long, tree {_OUTLINE}"), "outlines", "zstd")
    sizes = trees.groupBy(*keys).agg(F.count("*").alias("pages"))
    texts = F.array_distinct(F.transform(F.filter("tree", lambda n: n["length"] > 0), lambda n: n["sum"]))
    # A page has few texts that stand on nearly all pages, so that these lists are short.
    template = (trees.select(*keys, F.explode(texts).alias("sum")).groupBy(*keys, "sum").agg(F.count("*").alias("n"))
                .join(sizes, keys).where((F.col("n") >= LEAST_PAGES) & (F.col("n") >= TEMPLATE_SHARE * F.col("pages")))
                .groupBy(*keys).agg(F.sort_array(F.collect_list("sum")).alias("template")))
    order = Window.partitionBy(*keys).orderBy("rank")
    aligned = (trees.withColumn("place", F.row_number().over(order)).where(F.col("place") <= ALIGNED_PAGES)
               .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("place", "tree"))).alias("trees")))
    return aligned.join(template, keys, "left").select(*keys, "trees", "template").mapInArrow(
        _with_paths, "host string, layout long, path array<string>, template array<long>")


def _with_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "html"):
            found = [layout(outline(parse_page(page or ""))) for page in part.column("html").to_pylist()]
            yield part.append_column("layout", pa.array(found, pa.int64()))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "html"):
            texts = [extract(page or "", path, template) for page, path, template in zip(
                *(part.column(c).to_pylist() for c in ("html", "path", "template")), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text (empty if there is none) and n_chars, its code points.

    Needs page_id, url and html; other columns are ignored. Null and empty
    pages have an empty text. Pages without a host share their wrappers. A
    layout with few pages has no template to learn, so that its content is all
    that does not state another purpose. Very long pages cost in proportion to
    their length. Neither the order of rows nor repeated ones change a page's
    result; an empty table gives no rows.
    """
    wrappers = saved(learn_wrappers(pages), "wrappers").withColumnsRenamed({"host": "of_host", "layout": "of_layout"})
    kind = pages.schema["page_id"].dataType.simpleString()
    laid = (pages.select("page_id", "url", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"), "html")
            .mapInArrow(_with_layouts, f"page_id {kind}, url string, host string, html string, layout long"))
    joined = (laid.join(wrappers, (F.col("host") == F.col("of_host")) & (F.col("layout") == F.col("of_layout")), "left")
              .select("page_id", "url", "html", "path", "template"))
    return joined.mapInArrow(_extracted, f"page_id {kind}, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of `pages`."""
    return extract_main_text(read_input(spark, data_dir, "pages"))
