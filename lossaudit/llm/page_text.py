"""Main text of web pages by paths on which the pages of a host agree.

A page alone often misleads: a long footer or a short article upsets any score. Pages of one host share
their template, though. So every page scores its containers and votes for the generalised path (tags and
classes, without numbers) of the best one, Spark counts the votes per host, and each page is read again
at its host's winning path. A page without that path keeps its own best container.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from .tables import each_text, read_table, written

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^=>]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^=>]*+)*+)>|<[!?/][^>]*>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
TELLING = re.compile(r"class|id|role|hidden|style", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {t: re.compile(rf"</{t}[\s/>]", re.IGNORECASE) for t in ("script", "style", "textarea", "title", "xmp", "iframe", "noembed")}
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = set("body main article section div td".split())
# A new one of these ends an open one of those, unless the other tags stand between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}), "option": ({"option"}, {"select"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
CLOSES_P = BLOCKS - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "legend"}
P_STAYS = {"td", "th", "table", "caption", "button", "object", "body", "html"}

# What is no article text: by tag, by role, and by the words of a class or id.
SKIPPED_TAGS = set(
    "head script style noscript template nav footer aside button select option textarea iframe svg annotation annotation-xml object canvas "
    "audio video dialog menu title xmp noembed datalist".split())
SKIPPED_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog menu menubar toolbar".split())
# Elements named so never hold the article, however long they are.
READERS_WORDS = set("ad ads advert adverts advertisement advertising comment comments respond reply replies disqus".split())
SKIPPED_WORDS = READERS_WORDS | set(
    "sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices popup modal overlay nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer header masthead share sharing social related recommended newsletter subscribe subscription "
    "signup login search pagination pager toolbar widget widgets copyright skip disclaimer".split())
# Words that say nothing about what an element holds. With any other word, a name like 'search-algorithm' may be the article's own.
NEUTRAL_WORDS = set(
    "a above area articles aside bar below block blocks body bottom box btn button buttons center code col column container content desktop "
    "element entries entry feed field fixed form frame group head holder icon icons in inner input item items layer left line link links "
    "list lists main message mobile module my news outer page pages panel placeholder post posts primary region reader right row secondary "
    "section sections side site slot social stories sub text the thread title to toggle top unit user users view wrap wrapper zone".split())
# An element that holds so much of a page's text is no menu or notice, whatever its name.
MOST_TEXT = 0.75
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
OWN_PARTS = {"article", "post", "entry", "story", "content", "page"}
DEEPEST_SHARE = 0.9
PATH_CHARS = 400


@dataclass
class Page:
    """Text blocks in page order with the container each lies in and the tag that ended it, and the containers' parents and paths."""

    blocks: list[tuple[int, str, int]] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    doubtful: set[int] = field(default_factory=set)
    unlikely: set[int] = field(default_factory=set)
    parents: list[int] = field(default_factory=lambda: [-1])
    paths: list[str] = field(default_factory=lambda: [""])

    def best(self) -> int:
        """The container to vote for: the fullest article or main part, else the deepest that holds most text, with its title and lead."""
        own = [0] * len(self.parents)
        for container, text, linked in self.blocks:
            own[container] += max(len(text) - 2 * linked, 0)
        for i in range(len(own) - 1, 0, -1):
            own[self.parents[i]] += own[i]
        named = [i for i, p in enumerate(self.paths) if own[i] and re.match(r"(article|main)\b", p.rpartition("/")[2])]
        if named and own[top := max(named, key=lambda i: (own[i], -i))] >= own[0] / 2:
            return top
        at = [i for i in range(len(own)) if own[i] >= DEEPEST_SHARE * own[0]]
        return self.with_title(max(at)) if own[0] else 0

    def with_title(self, at: int) -> int:
        """The highest ancestor that adds only article parts to a container: title, lead, captions, but no lists of links.

        Text directly in the ancestor belongs to the article. Text in another container does so only under a
        main heading; one directly below the body may be the site's name and doesn't count for that.
        """
        above, up = {at}, at
        while up:
            up = self.parents[up]
            above.add(up)
        joins: list[int] = []  # for each container, the innermost of these that it lies in
        for i, parent in enumerate(self.parents):
            joins.append(i if i in above else joins[parent])
        headed, spoiled = len(joins), set()
        added, linked_in = defaultdict(int), defaultdict(int)
        for (container, text, linked), tag in zip(self.blocks, self.tags, strict=True):
            level = joins[container]
            if level == at:
                continue
            heading = tag in ("h1", "h2")
            if heading and not re.match(r"body\b|$", self.paths[level].rpartition("/")[2]):
                headed = min(headed, level)
            apart = container != level and self.paths[container] != self.paths[at]
            if (apart and level < headed) or (tag == "li" and 2 * linked > len(text)):
                spoiled.add(level)
            added[level] += len(text)
            linked_in[level] += 0 if heading else linked
        best = at
        while at and (at := self.parents[at]) not in spoiled and 2 * linked_in[at] <= added[at]:
            best = at if added[at] else best
        return best

    def text(self, path: str | None) -> str:
        """Blocks inside containers of that path; if there are none, inside the page's own best container."""
        chosen = {i for i, p in enumerate(self.paths) if p == path and path}
        inside = self.inside(chosen)
        if not any(inside[c] for c, _, _ in self.blocks):
            inside = self.inside({self.best()})
        return "\n".join(text for container, text, _ in self.blocks if inside[container])

    def drop_unlikely(self) -> None:
        """Drops forms, menus, notices and the like, but not one that the whole article lies in.

        That one holds most of the text in article and main elements. A page without these must have most of
        its text there, and not as links.
        """
        named = self.inside({i for i, p in enumerate(self.paths) if re.match(r"(article|main)\b", p.rpartition("/")[2])})
        size, links, main = ([0] * len(self.parents) for _ in range(3))
        for container, text, linked in self.blocks:
            size[container] += len(text)
            links[container] += linked
            main[container] += len(text) * named[container]
        for i in range(len(size) - 1, 0, -1):
            for each in (size, links, main):
                each[self.parents[i]] += each[i]
        holds = lambda i: 2 * main[i] > main[0] if main[0] else size[i] >= MOST_TEXT * size[0] and 2 * links[i] <= size[i]
        self.drop({i for i in self.unlikely if not holds(i)})

    def drop(self, containers: set[int]) -> None:
        dropped = self.inside(containers)
        kept = [i for i, (container, _, _) in enumerate(self.blocks) if not dropped[container]]
        self.blocks, self.tags = [self.blocks[i] for i in kept], [self.tags[i] for i in kept]

    def drop_link_lists(self) -> None:
        """Drops the doubtful containers, sections with an id like 'related', of which more than half is links."""
        size, links = [0] * len(self.parents), [0] * len(self.parents)
        for (container, text, linked), tag in zip(self.blocks, self.tags, strict=True):
            if tag not in HEADINGS:
                size[container] += len(text)
                links[container] += linked
        lists = set()
        for i in range(len(size) - 1, 0, -1):
            if i in self.doubtful and 2 * links[i] > size[i]:
                lists.add(i)
            else:
                size[self.parents[i]] += size[i]
                links[self.parents[i]] += links[i]
        self.drop(lists)

    def inside(self, chosen: set[int]) -> list[bool]:
        out: list[bool] = []
        for i, parent in enumerate(self.parents):
            out.append(i in chosen or (parent >= 0 and out[parent]))
        return out


KEPT, LINK_LIST, UNLIKELY, SKIPPED = range(4)


@lru_cache(maxsize=50_000)
def judged(tag: str, raw: str, in_article: bool) -> int:
    """What an element's tag and attributes say: ``SKIPPED`` whatever it holds, ``UNLIKELY`` unless the article lies in it,
    ``LINK_LIST`` if most of it is links, or ``KEPT``."""
    attributes = attributes_of(raw)
    if tag in SKIPPED_TAGS or (tag == "header" and not in_article):
        return SKIPPED
    if attributes.get("role", "").lower() in SKIPPED_ROLES or attributes.get("aria-hidden") == "true":
        return SKIPPED
    if "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return SKIPPED
    classes = attributes.get("class", "")
    if tag in ("html", "body", "main", "article") and not re.search(r"comment|repl(y|ies)", classes):
        return KEPT
    by_class, by_id = judged_names(classes), judged_names(attributes.get("id", ""))
    if by_id > LINK_LIST and is_titled(tag, classes, in_article):
        by_id = LINK_LIST
    found = max(by_class, by_id, UNLIKELY if tag == "form" or attributes.get("role", "").lower() == "form" else KEPT)
    return SKIPPED if found == UNLIKELY and tag not in BLOCKS else found


def is_titled(tag: str, classes: str, in_article: bool) -> bool:
    """Whether the id may come from the words of a heading, and so says nothing about the element's role."""
    return tag in HEADINGS or (in_article and (tag in ("p", "section") or "section" in classes.lower().split()))


def judged_names(names: str) -> int:
    """The strictest judgement on one of these classes or ids, by the words it begins and ends with."""
    found = KEPT
    for name in names.lower().split():
        first, *rest = words = re.split(r"[-_]+", name)
        last = words[-1]
        if first in ("with", "has", "no") or (last == "header" and first in OWN_PARTS) or not {first, last} & SKIPPED_WORDS:
            continue
        plain = all(w in SKIPPED_WORDS or w in NEUTRAL_WORDS or not w.isalpha() for w in words)
        found = max(found, LINK_LIST if not plain else SKIPPED if {first, last} & READERS_WORDS else UNLIKELY)
    return found


def attributes_of(raw: str) -> dict[str, str]:
    if "=" not in raw:
        return {"hidden": ""} if re.search(r"\bhidden\b", raw) else {}
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(raw)}
    return found | ({"hidden": ""} if re.search(r"\shidden(?=[\s/]|$)", ATTRIBUTE.sub("", raw)) else {})


def step(tag: str, raw: str) -> str:
    """One level of a generalised path: the tag and its classes without numbers."""
    classes = sorted({re.sub(r"\d+", "", c) for c in attributes_of(raw).get("class", "").lower().split()} - {""})
    return ".".join([tag, *classes])


def path_below(above: str, last: str) -> str:
    """The path one level down; where it gets long, a digest stands for the levels above."""
    if len(above) > PATH_CHARS:
        above = hashlib.md5(above.encode()).hexdigest()
    return f"{above}/{last}".lstrip("/")


def parse(html: str) -> Page:
    """The article text of a page, block by block, without what is ``judged`` to be something else."""
    page = Page()
    stack: list[tuple[str, bool, int, bool]] = []  # tag, skipped, container, link
    opened: dict[str, int] = defaultdict(int)  # open tags, so that a search of the stack is made only where it can find one
    skipped, container, link = False, 0, False
    parts: list[str] = []
    linked, at, end = 0, 0, len(html)
    last_markup = max(html.rfind(">"), html.rfind("<!--"))

    def flush(tag: str = "") -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            page.blocks.append((container, text, min(linked, len(text))))
            page.tags.append(tag)
        parts.clear()
        linked = 0

    def pop_to(depth: int) -> None:
        nonlocal skipped, container, link
        for t, *_ in stack[depth:]:
            opened[t] -= 1
            if parts and t in BLOCKS:
                flush(t)
        del stack[depth:]
        skipped, container, link = stack[-1][1:] if stack else (False, 0, False)

    while at < end:
        found = MARKUP.search(html, at) if at <= last_markup else None
        start = found.start() if found else end
        if start > at and not skipped:
            text = unescape(html[at:start])
            parts.append(text)
            linked += len(text) * link
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            for depth in range(len(stack) - 1, -1, -1) if opened[tag] > 0 else ():
                if stack[depth][0] == tag:
                    pop_to(depth)
                    break
                if stack[depth][0] in CONTAINERS and tag not in BLOCKS:
                    break
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br" and not skipped:
                parts.append(" ")
            continue
        if tag == "body":
            pop_to(next((i for i, x in enumerate(stack) if x[0] == "head"), len(stack)))
        ended, stays = ({"p"}, P_STAYS) if tag in CLOSES_P else ENDS.get(tag, (set(), set()))
        for depth in range(len(stack) - 1, -1, -1) if any(opened[t] > 0 for t in ended) else ():
            if stack[depth][0] in ended:
                pop_to(depth)
                break
            if stack[depth][0] in stays:
                break
        raw = found[3] if TELLING.search(found[3]) else ""
        if tag in BLOCKS:
            flush()
        in_article = opened["article"] + opened["main"] > 0
        judgement = judged(tag, raw, in_article)
        skipped = skipped or judgement == SKIPPED
        if not skipped and (tag in CONTAINERS or (judgement and tag in BLOCKS)):
            page.parents.append(container)
            page.paths.append(path_below(page.paths[container], step(tag, raw)))
            container = len(page.paths) - 1
            if judgement == UNLIKELY:
                page.unlikely.add(container)
            elif judgement == LINK_LIST:
                page.doubtful.add(container)
        link = link or tag == "a"
        if not found[3].endswith("/") or tag in BLOCKS:
            stack.append((tag, skipped, container, link))
            opened[tag] += 1
        else:
            skipped, container, link = stack[-1][1:] if stack else (False, 0, False)
        if tag in RAW:
            closing = RAW[tag].search(html, at)
            at = closing.start() if closing else end
    flush()
    if page.unlikely:
        page.drop_unlikely()
    if page.doubtful:
        page.drop_link_lists()
    return page


def host_of(url) -> F.Column:
    """Host name without port and a leading www, in lower case; null or odd addresses share the empty host."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1), F.lit(""))


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One row per host: the path that most of its pages vote for; ties go to the first in order."""

    @F.arrow_udf("string")
    def vote(texts: pa.Array) -> pa.Array:
        found = (parse(t) for t in each_text(texts))
        return pa.array([p.paths[p.best()] for p in found], pa.string())

    votes = pages.select(host_of(F.col(url)).alias("host"), vote(F.col(html).cast("string")).alias("path"))
    counted = votes.where("host <> '' and path <> ''").groupBy("host", "path").count()
    return counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("count"), "path")).alias("path"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """Adds the main text of every page. Null or empty html gives an empty text; repeated rows all stay.

    A column already named as ``text`` says is replaced; other columns stay.
    """

    @F.arrow_udf("string")
    def extract(texts: pa.Array, paths: pa.Array) -> pa.Array:
        each = zip(each_text(texts), paths.to_pylist(), strict=True)
        return pa.array([parse(t).text(p) for t, p in each], pa.string())

    rows = pages.select(F.struct("*").alias("page"), host_of(F.col(url)).alias("host"), F.col(html).cast("string").alias("source"))
    # One short row for each host; where these are few enough to be broadcast, the pages stay where they are.
    paths = bounded_broadcast(written(host_paths(pages, url, html), "host-paths"))
    found = rows.join(paths, "host", "left").select("page", extract("source", "path").alias("found"))
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c != text]
    return found.select(*kept, F.col("found").alias(text))


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
