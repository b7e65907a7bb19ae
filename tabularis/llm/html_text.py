"""Main text of web pages by wrappers inferred from the pages of a site.

The pages of a site are aligned one after the other into one union-free regular
expression over their tags and texts, in which siblings keep their order.  What
only some pages have becomes an optional group, what comes again a repeated one,
and text that differs becomes a slot.  Slots hold what a page says; text that
stays the same on different pages belongs to the template.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.persist import written
from tabularis.sources import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>|[^<]+|<""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg".split())
#: An element that ends when another of its kind begins, and what it cannot be closed across.
CLOSED_BY_NEXT = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}
#: Elements and names in class, id or role attributes that never hold main text.
BOILERPLATE = frozenset("nav footer aside form head button select dialog script style textarea title noscript template "
                        "iframe svg object".split())
ADVERTS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo".split())
COMMENTS = frozenset("comment comments respond replies disqus".split())
BOILERPLATE_NAMES = ADVERTS | COMMENTS | frozenset(
    "banner nav navigation menu navbar breadcrumb breadcrumbs sidebar aside header footer cookie cookies consent notice "
    "notices alert popup modal newsletter subscribe share sharing social related form login search complementary "
    "contentinfo".split())
#: Words that say nothing about what an element is for; with them a listed word still names it.
STRUCTURE = frozenset("list area section box container wrapper wrap block slot unit inner outer left right top bottom thread "
                      "widget bar links buttons item items group".split())
ARTICLE = frozenset(["article", "main"])
#: Their ids are anchors made from what they say.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Partial wrappers of one site that are merged in one task before the last merge.
MERGE_GROUPS = 64


@lru_cache(maxsize=4096)
def _key(tag: str, attributes: str) -> str:
    """An element's name in the wrapper: its tag and, after a space, a mark.

    ``+`` is an article and ``-`` boilerplate by its tag.  ``-`` with a word is
    an element with that name, ``?`` with a word one with a name that only
    contains the word; for both, the wrapper has to show what they hold.
    """
    if tag in BOILERPLATE or tag == "header":  # what an article calls its header is its title
        return f"{tag} -"
    if tag in ARTICLE:
        return f"{tag} +"
    if tag in ("html", "body") or tag in HEADINGS:
        return tag
    names = {w for found in NAMES.findall(attributes) for w in "".join(found).lower().split()}
    words = [[w for w in re.split(r"[^a-z]+", name) if w] for name in names]
    if whole := {w[0] for w in words if w and w[0] in BOILERPLATE_NAMES and STRUCTURE.issuperset(w[1:])}:
        return f"{tag} -{min(whole)}"
    if part := {w for name in words for w in name} & BOILERPLATE_NAMES:
        return f"{tag} ?{min(part)}"
    return tag


class Node:
    """An element (or text, named ``#``) of a page or wrapper, with its parts in order.

    ``text`` is a checksum of all text inside, or ``*`` once pages differ.
    ``different`` has checksums of pages that hold it, two at most, so that
    copies of one page do not count as several.
    """

    __slots__ = ("name", "parts", "pages", "repeated", "text", "chars", "linked", "different", "level")

    def __init__(self, name, pages=1, repeated=False, text="", chars=0, linked=0, different=()):
        self.name, self.pages, self.repeated, self.text = name, pages, repeated, text
        self.chars, self.linked, self.different = chars, linked, different
        self.parts: list[Node] = []
        self.level = 0

    def all(self) -> list[Node]:
        """This node and all below it, in page order."""
        found, todo = [], [self]
        while todo:
            node = todo.pop()
            found.append(node)
            todo.extend(reversed(node.parts))
        return found


def _crc(text: str) -> str:
    return f"{zlib.crc32(text.encode('utf-8', 'replace')):08x}"


def page_tree(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The elements of a page that hold text, and its blocks of text with their nodes.

    Missing end tags are implied as browsers do for paragraphs, list items and
    table cells.  Comments, scripts and the like are passed over, and so are
    adverts within a line.
    """
    root = Node("")
    stack: list[tuple[str, Node]] = [("", root)]
    joined = 1  # elements of the stack that are parts of the one above
    blocks: list[tuple[Node, str]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    advert, inside = "", 0

    def end_block() -> None:
        nonlocal linked, joined
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            for k in range(joined, len(stack)):
                stack[k - 1][1].parts.append(stack[k][1])
            joined = len(stack)
            leaf = Node("#", text=_crc(text), chars=len(text), linked=linked)
            stack[-1][1].parts.append(leaf)
            blocks.append((leaf, text))
        parts.clear()
        linked = 0

    while match := TOKEN.match(page, at):
        at = match.end()
        tag = match[2]
        if tag is None:
            if not advert and not match[0].startswith(("<!", "<?")):
                parts.append(match[0])
                linked += in_link * len(match[0])
            continue
        tag = tag.lower()
        if tag in INLINE:
            if advert:
                inside += (tag == advert) * (-1 if match[1] else 1)
                advert = advert if inside else ""
            elif tag == "br":
                parts.append(" ")
            elif not match[1] and tag not in VOID and match[3] and _key(tag, match[3]).partition(" -")[2] in ADVERTS:
                advert, inside = tag, 1
            elif tag == "a":
                in_link = not match[1]
            continue
        advert = ""
        if parts:
            end_block()
        if match[1]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        else:
            if tag in RAW:
                end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            if tag in VOID:
                continue
            if stack[-1][0] == "p":
                stack.pop()
            if tag in CLOSED_BY_NEXT:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] in CLOSED_BY_NEXT[tag]:
                        break
                    if stack[k][0] == tag or {stack[k][0], tag} in ({"dt", "dd"}, {"td", "th"}):
                        del stack[k:]
                        break
            joined = min(joined, len(stack))
            stack.append((tag, Node(_key(tag, match[3]))))
        joined = min(joined, len(stack))
    end_block()
    whole = _crc("\n".join(text for _, text in blocks))
    for node in reversed(root.all()):
        node.different = (whole,)
        if node.parts:
            node.text = _crc(" ".join(p.text for p in node.parts))
            node.chars, node.linked = sum(p.chars for p in node.parts), sum(p.linked for p in node.parts)
    return root, blocks


def _anchors(left: Sequence[Node], right: Sequence[Node]) -> list[tuple[int, int]]:
    """Places of the same unique text in both, as many as keep their order."""
    def unique(nodes: Sequence[Node]) -> dict[tuple[str, str], int]:
        found: dict[tuple[str, str], int] = {}
        for k, node in enumerate(nodes):
            key = node.name, node.text
            found[key] = -1 if key in found or node.text == "*" else k
        return found

    known = unique(left)
    pairs = [(known.get(key, -1), j) for key, j in unique(right).items() if j >= 0]
    tails: list[int] = []
    ends: list[tuple] = []  # the best rising row of pairs of each length, as linked pairs
    for i, j in sorted((p for p in pairs if p[0] >= 0), key=lambda p: p[1]):
        k = bisect_left(tails, i)
        entry = (i, j, ends[k - 1] if k else None)
        tails[k:k + 1], ends[k:k + 1] = [i], [entry]
    out, entry = [], ends[-1] if ends else None
    while entry:
        out.append(entry[:2])
        entry = entry[2]
    return out[::-1]


def _runs(nodes: Sequence[Node], first: int, end: int) -> list[tuple[str, list[int]]]:
    return [(name, list(run)) for name, run in groupby(range(first, end), lambda k: nodes[k].name)]


def places(left: Sequence[Node], right: Sequence[Node]) -> list[int | None]:
    """For each node of ``right`` the node of ``left`` that it continues; None for new ones.

    Equal texts hold both sides together.  Between them, runs of elements of the
    same name are aligned in order.  What is left over repeats an element of its
    name there, if that one's text changes, and is new otherwise.
    """
    out: list[int | None] = [None] * len(right)
    i = j = 0
    for to_i, to_j in [*_anchors(left, right), (len(left), len(right))]:
        if i < to_i and j < to_j:
            ours, theirs = _runs(left, i, to_i), _runs(right, j, to_j)
            names = [n for n, _ in ours], [n for n, _ in theirs]
            same = [(0, 0, len(ours))] if names[0] == names[1] else SequenceMatcher(None, *names, autojunk=False).get_matching_blocks()
            for a, b, size in same:
                for k in range(size):
                    for x, y in zip(ours[a + k][1], theirs[b + k][1]):
                        out[y] = x
            changing = {left[x].name: x for x in range(i, to_i) if left[x].text == "*"}
            changing |= {left[x].name: x for y, x in enumerate(out[j:to_j], j) if x is not None and left[x].text != right[y].text}
            for y in range(j, to_j):
                if out[y] is None:
                    out[y] = changing.get(right[y].name)
        if to_j < len(right):
            out[to_j] = to_i
        i, j = to_i + 1, to_j + 1
    return out


def align(wrapper: Node, page: Node) -> Node:
    """Widen ``wrapper`` to the least expression that also covers ``page``, a page or another wrapper."""
    todo = [(wrapper, page, False)]
    while todo:
        ours, theirs, again = todo.pop()
        added: dict[int, list[Node]] = {}
        used: set[int] = set()
        last = 0
        for k, part in zip(places(ours.parts, theirs.parts), theirs.parts):
            if k is None:
                added.setdefault(last, []).append(part)
            else:
                todo.append((ours.parts[k], part, k in used))
                used.add(k)
                last = max(last, k + 1)
        if added:
            ours.parts = [n for k in range(len(ours.parts) + 1) for n in (*added.get(k, ()), *ours.parts[k:k + 1])]
        ours.pages = max(ours.pages, theirs.pages) if again else ours.pages + theirs.pages
        ours.repeated |= theirs.repeated or again
        ours.text = ours.text if ours.text == theirs.text else "*"
        ours.chars += theirs.chars
        ours.linked += theirs.linked
        ours.different = tuple(sorted({*ours.different, *theirs.different})[:2])
    return wrapper


def expression(wrapper: Node) -> str:
    """The wrapper as text: ``#`` is a text slot, ``=`` text of the template, ``?`` optional and ``+`` repeated."""
    out: list[str] = []
    todo: list = [(part, wrapper.pages) for part in reversed(wrapper.parts)]
    while todo:
        entry = todo.pop()
        if isinstance(entry, str):
            out.append(entry)
            continue
        node, pages = entry
        end = "+" * node.repeated + "?" * (node.pages < pages)
        if node.name == "#":
            out.append(("#" if node.text == "*" else "=") + end)
        else:
            out.append(f"<{node.name.partition(' ')[0]}>")
            todo += [f"</>{end}", *((part, node.pages) for part in reversed(node.parts))]
    return "".join(out)


def to_json(wrapper: Node) -> str:
    """All nodes in page order, each with its number of parts, so that depth has no limit."""
    return json.dumps([[n.name, n.pages, n.repeated, n.text, n.chars, n.linked, n.different, len(n.parts)] for n in wrapper.all()],
                      separators=(",", ":"))


def from_json(text: str) -> Node:
    top = Node("")
    waiting = [[top, 1]]
    for name, pages, repeated, mark, chars, linked, different, size in json.loads(text):
        node = Node(name, pages, repeated, mark, chars, linked, tuple(different))
        waiting[-1][0].parts.append(node)
        waiting[-1][1] -= 1
        while waiting and not waiting[-1][1]:
            waiting.pop()
        if size:
            waiting.append([node, size])
    return top.parts[0]


def _judge(wrapper: Node) -> Node:
    """Set the ``level`` of each node: how likely its text is main text.

    3 in an article, 2 in an article within an element named like boilerplate,
    1 elsewhere, 0 for boilerplate and -1 for all that it holds.  Text is part of the
    template if it is the same on different pages and on half of those that
    have the element around it.  Where pages hardly differ they are copies of
    each other, which show nothing about a template.
    """
    nodes = wrapper.all()
    changed = sum(n.chars for n in nodes if n.name == "#" and n.text == "*")
    telling = 4 * changed >= wrapper.chars

    def fixed(node: Node, around: int) -> bool:
        return telling and node.text != "*" and len(node.different) > 1 and 2 * node.pages >= around

    def boilerplate(node: Node, mark: str, around: int) -> bool:
        """Whether an element is what its name says; a name that only contains a listed word needs proof."""
        if 2 * node.linked > node.chars or fixed(node, around) or mark[1:] in COMMENTS and mark[0] == "-":
            return True
        # What a single page has is no part of the template, whatever its name.
        return mark[0] == "-" and not (len(node.different) == 1 and 5 * node.pages <= wrapper.pages)

    wrapper.level = 1
    for node in nodes:
        for part in node.parts:
            tag, _, mark = part.name.partition(" ")
            level = node.level
            if level < 0:
                pass
            elif tag == "#":
                if level == 1 and (fixed(part, node.pages) or 2 * part.linked > part.chars):
                    level = 0
            elif mark == "+":
                level = max(level, 3 if level == 1 else 2)
            elif mark == "-" and not (level > 1 and tag == "header"):
                level = 0 if tag == "form" and level < 2 else -1  # some sites put the whole page into a form
            elif (mark[:1] == "-" or (mark and level > 1)) and boilerplate(part, mark, node.pages):
                level = -1 if level > 1 else 0
            part.level = level
    return wrapper


@lru_cache(maxsize=256)
def _judged(wrapper: str) -> Node:
    return _judge(from_json(wrapper))


def main_text(page: str, wrapper: str) -> str:
    """The blocks in the best slots that the page fills, one line each.

    Without an article outside of elements named like boilerplate, the longer
    of the other texts counts: the article inside one, or the text elsewhere.
    """
    root, blocks = page_tree(page)
    todo = [(_judged(wrapper), root)]
    while todo:
        ours, theirs = todo.pop()
        theirs.level = ours.level
        for k, part in zip(places(ours.parts, theirs.parts), theirs.parts):
            if k is None:
                for node in part.all():
                    node.level = ours.level
            else:
                todo.append((ours.parts[k], part))
    chars = [sum(leaf.chars for leaf, _ in blocks if leaf.level == k) for k in range(4)]
    best = 3 if chars[3] else 2 if chars[2] > chars[1] else 1
    return "\n".join(text for leaf, text in blocks if leaf.level == best)


def _merged(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each key; the last column holds wrappers."""
    found: dict[tuple, Node] = {}
    for batch in batches:
        for *key, wrapper in zip(*(c.to_pylist() for c in batch.columns)):
            node = from_json(wrapper)
            found[tuple(key)] = align(found[tuple(key)], node) if tuple(key) in found else node
    columns = [*zip(*found)] if found else [()] * (len(names) - 1)
    types = [pa.string(), *[pa.int64()] * (len(names) - 2), pa.string()]
    values = [*columns, [to_json(w) for w in found.values()]]
    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)


def infer_wrappers(pages: DataFrame, site_col: str, html_col: str) -> DataFrame:
    """``site`` and ``wrapper`` (JSON) of every site, from all of its pages.

    Each task aligns its own pages of a site; those partial wrappers are then
    merged in two steps, so that no task sees all pages of a large site.
    """
    names = ["site", "part", "wrapper"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() % MERGE_GROUPS
        for batch in batches:
            found: dict = {}
            for site, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                node = page_tree(page.as_py() or "")[0]
                found[site] = align(found[site], node) if site in found else node
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), pa.array([part] * len(found), pa.int64()),
                 pa.array([to_json(w) for w in found.values()], pa.string())], names)

    schema = "site string, part bigint, wrapper string"
    partial = pages.select(site_col, html_col).mapInArrow(fold, schema)
    some = partial.repartition("site", "part").mapInArrow(lambda b: _merged(b, names), schema)
    return some.select("site", "wrapper").repartition("site").mapInArrow(
        lambda b: _merged(b, ["site", "wrapper"]), "site string, wrapper string")


def extract_text(pages: DataFrame, html_col: str = "html", url_col: str = "url", output_col: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each, empty if there is none.

    Pages without an address or host form one site.  A null page counts as
    empty; every row and column stays, and a column named ``output_col`` is
    replaced.
    """
    site = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rest = [c for c in pages.columns if c != output_col]
    sited = pages.select(*rest, site.alias("__site"), F.col(html_col).alias("__html"))
    # As a table of known size, so that Spark need not move the pages when the wrappers are few.
    wrappers = written(infer_wrappers(sited, "__site", "__html"), "wrappers").withColumnRenamed("site", "__site")
    joined = sited.join(wrappers, "__site").select(*rest, "__html", "wrapper")
    schema = pages.select(*rest, F.lit("").alias(output_col)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, page, wrapper = batch.columns
            texts = [main_text(p.as_py() or "", w.as_py()) for p, w in zip(page, wrapper)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], schema.names)

    return joined.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    # The page itself is passed on once, as the text's source.
    texts = extract_text(pages, output_col="text").select("page_id", "url", "text")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
