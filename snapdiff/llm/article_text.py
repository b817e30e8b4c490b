"""Main text of web pages, found where the pages of a host agree that it is."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.staging import in_small_batches
from snapdiff.sources.tables import read_table

#: Elements whose content is never text of the page.
_RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in
        "script style noscript template svg iframe object canvas audio video textarea select title".split()}
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)", re.S)
_QUOTE_OR_END = re.compile(r"""[>"']""")
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr picture".split())
_EMPTY = frozenset("br hr img meta link input source track area base col embed param".split())
_CONTAINERS = frozenset("article main section div td body center".split())
#: Elements that close an open element of the same kind before them.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre "
                    "section table ul li td th tr".split())
_AROUND = frozenset("nav footer aside form menu dialog button fieldset".split())
_AROUND_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
#: Whole class names and ids of comment sections, of page headers, and of other parts around an article.
_COMMENTS = re.compile(r"(?:comments?|commentlist|comments?[-_](?:list|area|section|thread|form|wrapper|container|respond|reply)|disqus(?:_thread)?|respond|replies)", re.I)
_HEADERS = re.compile(r"(?:(?:site|page|main|top)[-_]?)?header|masthead|banner", re.I)
_AROUND_NAMES = re.compile(
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|(?:(?:site|page|main|top|posts?)[-_]?)?(?:menu|nav|navbar|navigation|footer)|nav-links|breadcrumbs?|"
    r"(?:(?:left|right|primary|secondary|main)[-_])?side-?bar|notices?|alert|popup|modal|overlay|signup|login|toolbar|widget|widget-area|footer-widgets|"
    r"(?:cookies?|consent|gdpr|privacy)(?:[-_](?:notice|banner|bar|consent|popup|modal|overlay|message))?|"
    r"(?:ad|newsletter|subscri\w+|share|sharing|social|related|recommend\w*)(?:[-_](?:box|banner|bar|block|buttons?|container|form|icons|"
    r"links|list|media|section|signup|slot|unit|wrapper|articles|content|posts|stories))?|pagination|pager)(?:[-_]?\d+)?", re.I)
_NUMBER = re.compile(r"\d+")
#: A page's own container may hold this many times the text of the host's and still count as the same article.
MOST_AROUND = 1.25


@dataclass
class Page:
    """Elements of a page as parent, path and whether they surround the article; blocks of text in them."""

    parents: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [""])
    paths: list[str] = field(default_factory=lambda: [""])
    around: list[bool] = field(default_factory=lambda: [False])
    names: list[str] = field(default_factory=lambda: [""])  # the class or id that speaks for a part around the article
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links


def telling_name(names: list[str], in_article: bool) -> str:
    """The first name that parts around an article have; headers inside an article are its own."""
    for name in names:
        if _COMMENTS.fullmatch(name) or _AROUND_NAMES.fullmatch(name) or not in_article and _HEADERS.fullmatch(name):
            return name
    return ""


def running_text(page: Page) -> list[int]:
    """For each element the characters of text inside it that are neither links nor around the article."""
    score = [0] * len(page.tags)
    for element, text, linked in page.blocks:
        if not page.around[element]:
            score[element] += max(0, len(text) - 2 * linked)
    for element in range(len(page.tags) - 1, 0, -1):  # children come after their parents
        score[page.parents[element]] += score[element]
    return score


def leave_out_named(page: Page) -> None:
    """Mark the elements whose names say that they surround the article.

    Names can mislead: an element that contains the article or most of the
    running text stays, and so do all elements of a name that together hold most
    of it. A comment section may be longer than the article, so it only stays
    if there is hardly any other text.
    """
    for comments, most in ((True, 0.9), (False, 0.5)):
        names = [name if bool(_COMMENTS.fullmatch(name)) == comments else "" for name in page.names]
        if not any(names):
            continue
        score, below = running_text(page), [False] * len(names)
        for element in range(1, len(names)):
            below[element] = below[page.parents[element]] or bool(names[element])
        # comments can be article elements too
        article = max((i for i, tag in enumerate(page.tags) if tag in ("article", "main") and score[i] and not (comments and below[i])),
                      key=lambda i: (page.tags[i] == "article", score[i]), default=0)
        holds = {0}
        while article:
            article = page.parents[article]
            holds.add(article)
        misleading: set[str] = set()
        while True:
            out, held = [False] * len(names), Counter()
            for element in range(1, len(names)):
                out[element] = out[page.parents[element]]
                name = names[element]
                if name and not out[element] and name not in misleading and element not in holds and score[element] <= most * score[0]:
                    out[element] = True
                    held[name] += score[element]
            wrong = {name for name, n in held.items() if n > most * score[0]}
            if not wrong:
                break
            misleading |= wrong
        page.around = [a or b for a, b in zip(page.around, out)]


def tag_end(html: str, at: int, unclosed: set[int]) -> int:
    """Where the tag ends whose attributes begin at ``at``: after the first '>' outside quotes, or else after the first one.

    ``unclosed`` gathers the quotes from which no such end was found, so that
    no part of a page is searched again and again.
    """
    passed, place = [], at
    while found := _QUOTE_OR_END.search(html, place):
        if found[0] == ">":
            return found.end()
        if found.start() in unclosed:
            break
        passed.append(found.start())
        place = html.find(found[0], found.end()) + 1
        if not place:
            break
    unclosed.update(passed)
    return html.find(">", at) + 1 or len(html)


def read_page(html: str) -> Page:
    """Parse a page; tags that are missing, unclosed or out of order do no harm."""
    page, stack, text, linked, in_link = Page(), [0], [], 0, False
    open_tags: Counter[str] = Counter()
    last = html.rfind(">") + 1  # no tag ends after it

    def flush() -> None:
        nonlocal linked
        if text:
            block = " ".join(unescape("".join(text)).split())
            if block:
                page.blocks.append((stack[-1], block, linked))
            text.clear()
        linked = 0

    def close(names: set[str] | frozenset[str], stop: frozenset[str]) -> None:
        if not any(open_tags[name] for name in names):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if page.tags[stack[depth]] in names:
                open_tags.subtract(page.tags[element] for element in stack[depth:])
                del stack[depth:]
                return
            if page.tags[stack[depth]] in stop:
                return

    at, unclosed = 0, set()
    while token := _TOKEN.search(html, at, last):
        if token.start() > at:
            text.append(html[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        if not token[2]:
            continue
        tag, closing, inside = token[2].lower(), token[1], at
        at = tag_end(html, at, unclosed)
        if tag in _RAW and not closing:
            end = _RAW[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in _INLINE:
            in_link = (not closing) if tag == "a" else in_link
            continue
        if tag == "br":
            text.append(" ")
            continue
        flush()
        if closing:
            in_link = False
            close({tag}, frozenset())
            continue
        if tag in _EMPTY:
            continue
        if tag in _CLOSES:
            close(_CLOSES[tag], frozenset(("ul", "ol", "dl", "table", "div", "section", "article")))
        if tag in _ENDS_P:
            close({"p"}, frozenset(("div", "section", "article", "td", "body")))
        own = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(html, inside, at - 1)}
        parent = stack[-1]
        in_article = open_tags["article"] + open_tags["main"] > 0
        top = page.tags[parent] in ("", "html", "body") or tag == "header" and not in_article
        around = (page.around[parent] or tag in _AROUND or tag == "header" and top or own.get("role", "").lower() in _AROUND_ROLES
                  or "hidden" in own or own.get("aria-hidden") == "true")
        names = [] if tag in ("html", "body", "article", "main") else f"{own.get('class', '')} {own.get('id', '')}".split()
        label = ".".join([tag, *sorted(_NUMBER.sub("#", own.get("class", "")).split())])
        page.parents.append(parent)
        page.tags.append(tag)
        page.paths.append(blake2b(f"{page.paths[parent]}>{label}".encode(), digest_size=8).hexdigest())  # of one length at any depth
        page.around.append(around)
        page.names.append(telling_name(names, in_article))
        stack.append(len(page.tags) - 1)
        open_tags[tag] += 1
    if at < len(html):
        text.append(re.sub(r"<[a-zA-Z/!].*", "", html[at:], flags=re.S))  # a tag cut off by the end
    flush()
    leave_out_named(page)
    return page


def best_container(page: Page) -> int:
    """The innermost container that holds a page's whole article; 0 (all) if there is none.

    The article is what lies in main elements, or else in article elements, if
    they hold most of the running text, and the page's title if that stands
    before them. Otherwise it is all running text and every title, so a short
    lead beside the body counts too.
    """
    score = running_text(page)
    titles = [element for element, _, _ in page.blocks if page.tags[element] == "h1" and not page.around[element]]
    for tag in ("main", "article"):
        inside, parts = [False] * len(page.tags), []
        for element in range(1, len(page.tags)):
            inside[element] = inside[page.parents[element]]
            if page.tags[element] == tag and not inside[element] and not page.around[element]:
                inside[element] = True
                parts += [element] * (score[element] > 0)
        if sum(score[element] for element in parts) > 0.6 * score[0]:
            parts += [] if any(inside[element] for element in titles) else titles
            break
    else:
        parts = titles + [element for element, text, linked in page.blocks if not page.around[element] and len(text) > 2 * linked]
    held = [0] * len(page.tags)
    for element in parts:
        held[element] += 1
    for element in range(len(page.tags) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    return max((i for i, tag in enumerate(page.tags) if parts and tag in _CONTAINERS and held[i] == len(parts)), default=0)


def text_in(page: Page, path: str | None) -> str:
    """The text of the containers with this path, or of the page's own best one if it has none.

    A page's own container also stays where it only adds a little around them,
    such as a title or a lead.
    """
    own = best_container(page)
    voted = {i for i, x in enumerate(page.paths) if x and x == path and not page.around[i]}

    def blocks(chosen: set[int]) -> list[str]:
        within = [False] * len(page.tags)
        for element in range(len(page.tags)):
            within[element] = element in chosen or element > 0 and within[page.parents[element]]
        return [text for element, text, _ in page.blocks if within[element] and not page.around[element]]

    mine, theirs = blocks({own}), blocks(voted)
    both = blocks({own} | voted)
    size = lambda parts: sum(map(len, parts))
    return "\n\n".join(mine if not theirs or len(both) == len(mine) and size(mine) <= MOST_AROUND * size(theirs) else theirs)


def main_text(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Add ``text``, the main text of every page, to the input's columns.

    Each page names the container that holds its whole article, as a path of
    tags and classes with numbers generalised. The path that most pages of a
    host name is the host's. Where a page has it, it decides, so a page whose own
    choice was a long comment or the whole page is put right; a title or lead
    around it stays. Other pages keep their own choice. Menus, headers, footers,
    sidebars, notices, adverts, forms and comments are left out, character
    references decoded, and blocks joined by an empty line.

    Null and empty pages have an empty text, pages without a host vote among
    themselves, repeated pages vote each, ties go to the smaller path, an empty
    table stays empty, and an input column ``text`` is replaced.
    """
    others = [name for name in pages.columns if name not in ("text", html)]
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    known = in_small_batches(pages).select(host.alias("host"), F.struct(*others).alias("kept"), F.coalesce(F.col(html), F.lit("")).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = (read_page(value.as_py()) for value in batch.column("html"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([page.paths[best_container(page)] for page in read], pa.string())], names=["host", "path"])

    votes = known.select("host", "html").mapInArrow(vote, "host string, path string").where("path <> ''")
    chosen = votes.groupBy("host", "path").agg(F.count("*").alias("n")).groupBy("host").agg(
        F.min(F.struct(-F.col("n"), "path")).alias("best")).select("host", F.col("best.path").alias("path"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_in(read_page(value.as_py()), path.as_py()) for value, path in zip(batch.column("html"), batch.column("path"))]
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(found, pa.string())], names=["kept", "text"])

    read = known.join(chosen, "host", "left").select("kept", "html", "path").mapInArrow(
        extract, f"kept {known.schema['kept'].dataType.simpleString()}, text string")
    return read.select("kept.*", "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text(pages, "url", "html").withColumn("n_chars", F.char_length("text").cast("long"))
