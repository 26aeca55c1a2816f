"""Main text of web pages, with the help of the other pages of the same site.

All pages of a host are merged into one style tree: a node for each place in
the markup (the names and classes from the root down), with the texts and the
child sequences seen there. A place that shows the same on page after page, such
as a notice or a menu, has low entropy-based importance, and its branch is
removed from every page. What markup itself declares decides first: menus,
footers, forms or adverts have no importance, and if a page has most of its text
in an article, the text around it has none. Class names only suggest: a branch
that holds the article stays, whatever it is called.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlake.llm.batches import map_batches
from mentionlake.llm.url_filter import with_host_and_path
from mentionlake.storage import ensure_shared_root

LEAST_PAGES = 5  # of a host, different ones, that have a place, before its importance is judged
LEAST_IMPORTANCE = 0.2
CONTENT_SHARE = 0.9  # of a place's importance that comes from its texts; the rest comes from its child sequences
BROADCAST_BYTES = 32 << 20  # of places and host names that travel to every task; more are joined by host

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag, among the blocks.
EMPTY = frozenset(["hr"])
#: What a new block of these kinds ends if it is still open.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Elements and words in class, id or role that mark what is not part of an article.
ASIDE = frozenset(["aside", "dialog", "footer", "form", "menu", "nav"])
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies footer login menu modal nav navbar navigation newsletter notice pagination popup promo related reply search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Of these, and for <article> itself, the words that mark comments and teasers, which are often <article> elements too.
CARD_WORDS = frozenset("card cards comment comments promo related reply sponsored teaser teasers".split())
#: Words that say how a part is laid out, not what it is: inside an article, share-buttons is no content, but share-price may be.
LAYOUT_WORDS = frozenset("area bar block body box button buttons container content group icons inner item items link links list panel post posts section slot unit wrap wrapper".split())
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|button|iframe|svg|object)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    # A quoted value may hold ">"; only if its quote never ends does the tag end at the first one.
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*(?:"[^"]*"|'[^']*')|=)*+(?=>)|[^>]*)>|<[!?/][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE)


@dataclass
class _Branch:
    """A branch whose names suggest that it is not part of an article."""

    cards: bool  # an <article> in it is a comment or teaser
    letters: int = 0
    article_letters: int = 0  # of articles that begin in it


@dataclass
class _Node:
    tag: str
    place: str
    aside: bool
    article: bool
    branches: tuple[_Branch, ...] = ()  # that it is in
    around: int = 0  # how many of them begin outside its article
    children: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A run of text between block elements."""

    place: str
    text: str
    aside: bool  # markup says that it is not part of an article
    article: bool  # it is inside an article


def _telling_words(names: str, in_article: bool) -> set[str]:
    """The words of an element's names; inside an article, only of names that have no word of their own."""
    split = [set(re.findall(r"[a-z]+", name)) for name in names.split()]
    return set().union(*(words for words in split if not in_article or words <= ASIDE_WORDS | CARD_WORDS | LAYOUT_WORDS))


def _enter(parent: _Node, tag: str, attributes: str) -> _Node:
    names = " ".join(sorted(filter(None, (m[2] or m[3] or m[4] for m in NAMES.finditer(attributes))))).lower() if "=" in attributes else ""
    words = _telling_words(names, parent.article) if names and tag not in ("html", "body", "article", "main") else set()
    label = f"{tag}.{names}" if names else tag
    parent.children.append(label)
    aside = parent.aside or tag in ASIDE or (tag == "header" and not parent.article)
    if tag == "article":  # only the first word of each name, as a post may be called has-comments
        cards = not CARD_WORDS.isdisjoint(re.findall(r"(?<![\w-])[a-z]+", names))
        suspect = cards
    else:
        cards = not CARD_WORDS.isdisjoint(words)
        suspect = not ASIDE_WORDS.isdisjoint(words) or ("header" in words and not parent.article)
    branches = (*parent.branches, _Branch(cards)) if suspect else parent.branches
    begins = tag == "main" or (tag == "article" and not any(b.cards for b in branches))
    return _Node(tag, f"{parent.place}/{label}", aside, parent.article or begins, branches, len(branches) if begins else parent.around)


def _judged(runs: list[tuple[_Node, str]]) -> list[Block]:
    """The texts as blocks, aside where a branch is that has less than half of the page's articles, or of its text if it has no article."""
    letters = article_letters = 0
    for node, text in runs:
        if node.aside:
            continue
        letters += len(text)
        for branch in node.branches:
            branch.letters += len(text)
        if node.article and len(node.branches) == node.around:
            article_letters += len(text)
            for branch in node.branches:
                branch.article_letters += len(text)
    holds = lambda b: 2 * b.article_letters >= article_letters if article_letters else 2 * b.letters > letters
    return [Block(node.place, text, node.aside or not all(map(holds, node.branches)), node.article) for node, text in runs]


def parse(page: str) -> tuple[list[Block], list[tuple[str, str]]]:
    """The page's blocks in order, and the sequence of children at each place."""
    end = page.rfind(">") + 1
    stack, runs, shapes, run = [_Node("", "", False, False)], [], [], []

    def flush() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            stack[-1].children.append("#")
            runs.append((stack[-1], text))

    def leave() -> None:
        node = stack.pop()
        shapes.append((node.place, " ".join(node.children)))

    at = 0
    for tag in MARKUP.finditer(page, 0, end):
        run.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            run.append(" ")
        if name not in BLOCKS:
            continue
        flush()
        if tag[2]:
            if any(node.tag == name for node in stack):
                while stack[-1].tag != name:
                    leave()
                leave()
            continue
        if stack[-1].tag == "p":  # a paragraph cannot hold another block
            leave()
        if stack[-1].tag in ENDS.get(name, ()):
            leave()
        if name not in EMPTY:
            stack.append(_enter(stack[-1], name, tag[4]))
    run.append(page[at:end])
    run.append(re.split(r"<[a-zA-Z/!?]", page[end:], maxsplit=1)[0])  # a page may stop within a tag
    flush()
    while len(stack) > 1:
        leave()
    return _judged(runs), shapes


def _main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that markup leaves: those in articles if these have at least half of the text, else all that are not aside."""
    kept = [b for b in blocks if not b.aside]
    inside = [b for b in kept if b.article]
    return inside if 2 * sum(len(b.text) for b in inside) >= sum(len(b.text) for b in kept) else kept


def main_text(page: str, dull: frozenset[str] = frozenset()) -> str:
    """The page's article, one block a line, without the branches at the places in ``dull``."""
    kept = _main_blocks(parse(page)[0])
    if dull:
        kept = [b for b in kept if not any(b.place == d or b.place.startswith(d + "/") for d in dull)]
    return "\n".join(b.text for b in kept)


def dull_places(pages: DataFrame) -> DataFrame:
    """(host, dull): the places of each host's style tree whose importance is low.

    ``pages`` has columns host and html. For both the texts and the child
    sequences at a place, variety is 1 if every page shows its own and 0 if all
    show the same. Pages with the same main text count once, as copies of one
    article would otherwise look like a notice. Plain paragraphs of an article
    are never judged.
    """
    ensure_shared_root(pages.sparkSession)

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda s: xxhash.xxh64_intdigest(s) - (1 << 63)
        for batch in batches:
            rows = []
            for host, page in zip(*(batch.column(i).to_pylist() for i in range(2))):
                blocks, shapes = parse(page or "")
                seen = {(b.place, "text", digest(b.text)) for b in blocks if not b.aside}
                seen |= {(place, "shape", digest(shape)) for place, shape in shapes}
                page_text = digest("\n".join(b.text for b in _main_blocks(blocks)))
                rows += [(host, *item, page_text) for item in seen]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["host", "place", "kind", "what", "page_text"])

    seen = map_batches(pages.select("host", "html"), observe, "host string, place string, kind string, what long, page_text long").distinct()
    shown = seen.groupBy("host", "place", "kind", "what").agg(F.count(F.lit(1)).alias("n"))
    # The entropy of what a place shows, relative to the most it could be, from how often each thing is shown.
    places = shown.groupBy("host", "place", "kind").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.log("n")).alias("repeats")).checkpoint()
    shapes = places.where("kind = 'shape'").select("host", "place", F.col("n").alias("pages"), F.col("repeats").alias("shape_repeats"))
    above = F.transform(F.sequence(F.lit(2), F.size(F.split("place", "/"))), lambda i: F.array_join(F.slice(F.split("place", "/"), 1, i), "/"))
    texts = places.where("kind = 'text'").select("host", F.explode(above).alias("place"), "n", "repeats")
    texts = texts.groupBy("host", "place").agg(F.sum("n").alias("n"), F.sum("repeats").alias("repeats"))
    variety = lambda repeats, n: 1 - F.col(repeats) / F.col(n) / F.log("pages")
    importance = CONTENT_SHARE * variety("repeats", "n") + (1 - CONTENT_SHARE) * variety("shape_repeats", "pages")
    judged = texts.join(shapes, ["host", "place"]).where((F.col("pages") >= LEAST_PAGES) & ~F.col("place").rlike(r"/(article|main)[^/]*(/[a-z0-9]+)*$|^/html[^/]*(/body[^/]*)?$"))
    return judged.where(importance < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_set("place").alias("dull"))


def extract(pages: DataFrame, key_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(key, url, text, n_chars) for every row of ``pages``.

    A null or empty page has an empty text; pages without a readable URL count as
    one host. Character references are decoded and white space in a block is one
    space. Repeated rows stay.
    """
    hosted = with_host_and_path(pages.select(key_col, url_col, F.col(html_col).alias("html")), url_col).drop("path")
    dull = dull_places(hosted).checkpoint()
    size = dull.agg(F.coalesce(F.sum(F.octet_length("host") + F.octet_length(F.array_join("dull", "")) + 16 * F.size("dull")), F.lit(0))).first()[0]
    joined = hosted.join(F.broadcast(dull) if size <= BROADCAST_BYTES else dull, "host", "left").select(key_col, url_col, "html", "dull")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", frozenset(dull or ())) for page, dull in zip(*(batch.column(i).to_pylist() for i in (2, 3)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [key_col, url_col, "text", "n_chars"])

    key_type = pages.schema[key_col].dataType.simpleString()
    return map_batches(joined, run, f"`{key_col}` {key_type}, `{url_col}` string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return extract(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
