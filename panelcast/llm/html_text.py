"""Main text of web pages, by deducing the template that a site's pages share.

The pages of a host come from a template with slots.  Tokens (tags with their
place, and pieces of text with theirs) that the template writes occur equally
often on each page, so tokens are grouped by their vector of occurrences over
the host's pages.  A class that is on most pages, and has several tokens that
nest in one page frame, belongs to the template; what is left fills slots.
Slots in menus, adverts, forms, comments and the like are told by the tags
around them.  Where a page marks an article, the slots inside it are the text.

Pages that consist mostly of template texts are copies of one page.  They say
nothing about the template, which is then deduced from the host's other pages,
and a template never takes most of a page.

Vectors are never stored: a token's vector is the exclusive-or of one hash for
each page and number of occurrences, which workers combine before the shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.store import written
from panelcast.llm.token_files import text_batches

#: Pages that a template shows on at least, the part of a host's pages that it covers, and tokens of a class.
MIN_PAGES = 4
MIN_SHARE = 0.8
MIN_TOKENS = 3
#: Parts of a page's paragraphs and of its whole text that a template takes at most.
MOST_PARAGRAPHS = 1 / 2
MOST_TEXT = 2 / 3

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|iframe|title|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul").split())
_PARAGRAPHS = tuple(f"/{name}" for name in "p h1 h2 h3 h4 h5 h6 blockquote pre li dd td".split())
_MAIN = frozenset(("article", "main"))
_ASIDE_TAGS = frozenset("head nav footer aside form button menu dialog".split())
_EMPHASIS = frozenset("abbr b cite code dfn em i kbd mark q s small strong sub sup time u var".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Whole names of classes, ids and roles, with the usual words before and after them.
_ASIDE_NAMES = re.compile(
    r"(?:(?:site|page|main|primary|secondary|global|top|bottom|left|right|header|footer|mobile|article|post|entry|cookie|google|"
    r"social|newsletter|user|text)[_-])*"
    r"(?:ads?|adverts?|advertisements?|advertising|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"dialog|disqus|footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promos?|"
    r"promotions?|related|replies|search|share|sharing|sidebar|signup|social|sponsors?|sponsored|subscribe|toolbar|widgets?)"
    r"(?:[_-](?:area|articles|banner|bar|block|box|buttons?|container|content|form|icons|inner|items?|links?|list|menu|notice|"
    r"panel|posts|respond|section|stories|thread|unit|widget|wrap|wrapper|\d+))*", re.I)

#: Names of what readers write, which may be longer than the article.
_READERS = re.compile(r"comment|disqus|replies|respond", re.I)

_ADVERTS = re.compile(r"(?<![a-z])(?:ads?|advert\w*|promo\w*|sponsor\w*)(?![a-z])", re.I)


def host(url: Column) -> Column:
    """Host name of a URL in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _named_aside(name: str, attributes: str, main: bool, place: str) -> bool:
    """Whether an element's class, id or role sets it aside.

    Ids of headings, and of an article's sections, tell their subject, and
    words inside a paragraph belong to their sentence unless they advertise.
    """
    if name in _EMPHASIS or name not in _BLOCKS and place.endswith(_PARAGRAPHS) and not _ADVERTS.search(attributes):
        return False
    subject = name in _HEADINGS or main and name == "section"
    return any(
        _ASIDE_NAMES.fullmatch(word) for kind, a, b, c in _NAMED.findall(attributes) if not (subject and kind.lower() == "id")
        for word in (a or b or c).split())


def page_blocks(html: str | None) -> tuple[list[str], list[tuple[str, str, bool, bool]]]:
    """Tags of a page and its blocks of text, in page order.

    A tag is given by the names of the elements around it.  A block is (place,
    text, in an article, set aside): set aside are menus, headers and footers
    of the page, adverts, forms, comments and the like.  An article inside
    such an element is the page's own if there is none outside and it is longer
    than the text outside.  An element of an article that has most of its text
    is not set aside for its name, unless that tells of readers' comments.
    """
    html = html or ""
    tags: list[str] = []
    blocks: list[tuple[str, str, bool, bool, bool, tuple[int, ...]]] = []
    # Open elements: name, place, in an article, set aside, set aside in the middle of a block, in an article that is set aside,
    # and the numbers of the article's elements around it that only their names set aside.
    stack: list[tuple[str, str, bool, bool, bool, bool, tuple[int, ...]]] = [("", "", False, False, False, False, ())]
    pieces: list[str] = []
    at = 0

    def close_block() -> None:
        if pieces:
            if text := " ".join(unescape("".join(pieces)).split()):
                blocks.append((stack[-1][1], text, stack[-1][2], stack[-1][3], stack[-1][5], stack[-1][6]))
            pieces.clear()

    def close(names: Iterable[str], within: Iterable[str]) -> None:
        """End the innermost open element of these names, unless one of ``within`` lies inside it."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    for found in _MARKUP.finditer(html):
        pieces.append(" " if stack[-1][4] else html[at:found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        is_block = name in _BLOCKS
        if is_block:
            close_block()
        if found[2]:
            close((name,), _MAIN - {name} if name not in ("html", "body") else ())
            continue
        if name == "body":
            close(("head",), ())
        elif name == "li":
            close(("li",), ("ul", "ol", "menu"))
        elif is_block:
            close(("p",), _BLOCKS)
        _, place, main, aside, inside, held, named = stack[-1]
        place = f"{place}/{name}" if is_block else place
        tags.append(f"{place}<{name}")
        if name in _VOID or found[4].endswith("/"):
            continue
        if name in _MAIN and not main:
            main, held, aside, inside, named = True, aside, False, False, ()
        if name not in ("html", "body", *_MAIN):
            new = name in _ASIDE_TAGS or name == "header" and not main
            if not new and not aside and "=" in found[4] and _named_aside(name, found[4], main, stack[-1][1]):
                if main and is_block and not _READERS.search(found[4]):
                    named = (*named, len(tags))
                else:
                    new = True
            inside = inside or new and not aside and not is_block
            aside = aside or new
        stack.append((name, place, main, aside, inside, held, named))
    pieces.append(" " if stack[-1][4] else html[at:])
    close_block()
    sizes = Counter({0: 0})
    for _, text, main, aside, _, named in blocks:
        if main and not aside:
            sizes.update(dict.fromkeys((0, *named), len(text)))
    blocks = [(place, text, main, aside or any(2 * sizes[i] <= sizes[0] for i in named), held)
              for place, text, main, aside, held, named in blocks]
    shown = [block for block in blocks if not block[3]]
    outside = sum(len(text) for _, text, _, _, held in shown if not held)
    own = not any(main and not held for _, _, main, _, held in shown) and outside < sum(len(text) for _, text, _, _, held in shown if held)
    return tags, [(place, text, main, aside or held and not own) for place, text, main, aside, held in blocks]


def _hash(*parts) -> int:
    from xxhash import xxh64_intdigest

    value = xxh64_intdigest("\0".join(map(str, parts)).encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def site_templates(pages: DataFrame) -> DataFrame:
    """Template texts of each host in ``pages`` (``id``, ``host``, ``html``): ``host``, ``template``.

    ``template`` has the hashes of the blocks, with their places, that the
    host's template writes.  Each is on ``MIN_SHARE`` of the pages, so the list
    is no longer than a page has blocks, over that share.
    """

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "html"):
            found: dict[tuple[str, int, bool], list[int]] = {}
            for page, name, html in zip(batch.column("id").to_pylist(), batch.column("host").to_pylist(), texts):
                tags, blocks = page_blocks(html)
                counts = Counter((_hash(tag), False) for tag in tags)
                counts.update((_hash(place, text), True) for place, text, _, _ in blocks)
                counts[0, False] = 1  # every page has one frame
                marks = {n: _hash(page, n) for n in set(counts.values())}
                for (token, is_text), n in counts.items():
                    seen = found.setdefault((name, token, is_text), [0, 0])
                    seen[0] += 1
                    seen[1] ^= marks[n]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*(k + tuple(v) for k, v in found.items())),
                                                (pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()))],
                names=["host", "token", "is_text", "pages", "vector"])

    vectors = written(
        pages.mapInArrow(tokens, "host string, token long, is_text boolean, pages long, vector long")
        .groupBy("host", "token", "is_text").agg(F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector")),
        "page-tokens")
    frames = vectors.where("token = 0 AND NOT is_text").select("host", F.col("pages").alias("all_pages"))
    classes = (
        vectors.groupBy("host", "pages", "vector").agg(F.count("*").alias("size")).join(frames, "host")
        .where((F.col("size") >= MIN_TOKENS) & (F.col("pages") >= MIN_PAGES) & (F.col("pages") >= MIN_SHARE * F.col("all_pages")))
    )
    return vectors.where("is_text").join(classes, ["host", "pages", "vector"]).groupBy("host").agg(
        F.collect_list("token").alias("template"))


def _slots(html: str | None, template: frozenset[int]) -> tuple[list[str], bool]:
    """Texts of a page's slots, and whether they are kept whole because the template has most of them."""
    blocks = [(place, text, main) for place, text, main, aside in page_blocks(html)[1] if not aside]
    blocks = [block for block in blocks if block[2]] or blocks
    texts = [text for _, text, _ in blocks]
    shared = [bool(template) and _hash(place, text) in template for place, text, _ in blocks]
    if not any(shared):
        return texts, False
    sizes = [[len(text), len(text) * place.endswith(_PARAGRAPHS)] for place, text, _ in blocks]
    size, paragraphs = map(sum, zip(*sizes))
    taken, taken_paragraphs = map(sum, zip(*(n for n, x in zip(sizes, shared) if x)))
    if taken > MOST_TEXT * size or taken_paragraphs > MOST_PARAGRAPHS * paragraphs:
        return texts, True
    return [text for text, x in zip(texts, shared) if not x], False


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """Text of a page's slots: those of its article, or else all that are not set aside.

    A page that consists mostly of template texts, as when a site repeats one page, is kept whole.
    """
    return "\n".join(_slots(html, template)[0])


def _page_templates(batch: pa.RecordBatch) -> Iterator[frozenset[int]]:
    """The template of each page's host."""
    known: dict[str, frozenset[int]] = {}
    for i, name in enumerate(batch.column("host").to_pylist()):
        if name not in known:
            known[name] = frozenset(batch.column("template")[i].as_py() or ())
        yield known[name]


def _pages_by_copy(pages: DataFrame, copies: bool) -> DataFrame:
    """The pages that consist mostly of template texts, or the others."""

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "html"):
            chosen = [_slots(html, template)[1] == copies for html, template in zip(texts, _page_templates(batch))]
            yield batch.select(["id", "host", "html"]).filter(pa.array(chosen, pa.bool_()))

    kept = pages.select("id", "host", "html", "template")
    return kept.mapInArrow(choose, kept.drop("template").schema)


def distinct_page_templates(pages: DataFrame) -> DataFrame:
    """Like :func:`site_templates`, but hosts with copies of one page have theirs from their other pages."""
    first = written(site_templates(pages), "first-templates")
    copied = written(_pages_by_copy(pages.join(first, "host"), True).select("host").distinct(), "copied-hosts")
    others = _pages_by_copy(pages.join(copied, "host", "left_semi").join(first, "host"), False)
    return first.join(copied, "host", "left_anti").unionByName(site_templates(others))


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: the id column, the URL column and ``text``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds in page order.  A null or empty
    page gives an empty text.  Pages without a host form one site.  Rows that
    repeat an id count as pages of their own.
    """
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         host(F.col(url_col)).alias("host"))
    templates = written(distinct_page_templates(named.select("id", "host", "html")), "site-templates")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "html"):
            found = [main_text(html, template) for html, template in zip(texts, _page_templates(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(found, pa.string())],
                                             names=["id", "url", "text"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return named.join(templates, "host", "left").select("id", "url", "host", "html", "template").mapInArrow(
        extract, f"id {id_type}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
