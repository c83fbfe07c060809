"""Main-text extraction from web pages, by two passes over a page's blocks.

A page is cut into blocks of text at its block-level tags.  The first pass looks
at each block alone: its length, its share of stop words and its share of linked
text decide whether it is main text, boilerplate, or too short to tell.  The
second pass gives every undecided block the label of its nearest decided
neighbour.  What the markup states outright (scripts, navigation, forms, adverts,
reader comments) is boilerplate whatever it reads like.

Pages are independent, so the work is one Arrow-batched function over the column
of markup: no shuffle, and a task holds one batch of pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Frequent function words of English, French, German, Spanish, Italian and Portuguese.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from has have he her his i in is it its not of on or our
    she that the their they this to was we were which will with you
    au aux avec ce ces dans de des du elle en est et être il je la le les leur lui mais ne nous
    par pas pour que qui sa se ses son sont sur un une vous
    als am auch auf aus bei das dass dem den der die ein eine einen einer er es für hat im ist
    mit nach nicht noch nur oder sich sie sind über um und von war wie wir zu zum zur
    al como con del el ella entre era esta este fue ha hay las lo los más muy no o para pero por
    sin sobre su sus también una uno y ya
    che di gli ha i il per più sono uma umas com da das do dos em mais não os ou são seu sua
    """.split()
)

# The most frequent words of each of these languages, to tell whether a page is in one.
LANGUAGES = [
    frozenset(words.split())
    for words in (
        "a and are as at be by for from in is it of on or that the this to was which with",
        "à au aux avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une",
        "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
        "a al como con de del el en es la las lo los no para por que se su un una y",
        "a al che con da dei del della delle di e è gli i il in la le non per si sono un una",
        "a as com da das de do dos e em mais na não no o os para por que se um uma",
    )
]
# Letters of scripts that write a word in about a third of the characters.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff]")

# Elements whose content is never shown as text.
UNSEEN = frozenset("script style noscript template head title svg math iframe object canvas audio video".split())
# Elements that hold page furniture or controls, never the article's own text.
FURNITURE = frozenset("nav footer aside form button select textarea menu dialog option fieldset label".split())
# Elements that mark the article.
ARTICLE = frozenset("article main".split())
# Elements that end a block of text.
BLOCK = frozenset(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul
    """.split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an opening tag of the same kind closes, and the one that holds their list.
SELF_CLOSING = {
    "p": frozenset(), "li": frozenset(("ul", "ol", "menu")), "option": frozenset(("select",)),
    "dt": frozenset(("dl",)), "dd": frozenset(("dl",)), "tr": frozenset(("table",)),
    "td": frozenset(("table", "tr")), "th": frozenset(("table", "tr")),
}
# Names in a class, id or role that mark page furniture: the whole name, its first or
# its last part.  "has-sidebar" or "no-comments" tells of the page, not of the element.
FURNITURE_NAMES = re.compile(
    r"(?:^|\s)(?!(?:\S*[_-])?(?:has|have|no|not|with|without|hide|show)[_-])(?:\S*[_-](?=[^\s_-]+(?:\s|$)))?(?:ad|ads|adv|advert|adverts|advertisement|advertising|banner|banners|breadcrumb|breadcrumbs|"
    r"captcha|comment|comments|commentlist|complementary|consent|contentinfo|cookie|cookies|copyright|disclaimer|"
    r"discussion|disqus|footer|gdpr|login|masthead|menu|menus|modal|nav|navbar|navigation|newsletter|notice|"
    r"notices|notification|overlay|pager|pagination|paywall|popup|privacy|promo|promos|promotion|related|"
    r"recommended|replies|reply|responses|search|share|sharing|sidebar|signup|skip|social|sponsor|sponsored|"
    r"subscribe|subscription|tags|toolbar|topbar|widget|widgets|alert)(?=$|[\s_-])",
    re.IGNORECASE,
)
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)",
    re.DOTALL,
)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# What hides an element: an attribute of that name, whatever the others say, or a style.
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.IGNORECASE)
HIDDEN_BY_VALUE = re.compile(r"aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
# Elements and names that may also surround an article: a page can stand in one form, and
# a story can be filed under "privacy".
WRAPPERS = frozenset(("form", "fieldset"))
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:post|story|article|entry|content|news|blog|text)(?=$|[\s_-])", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")

MAX_LINKED = 0.4      # share of linked characters above which a block is boilerplate
SHORT = 70            # characters below which a block is undecided
LONG = 200            # characters from which a block with some stop words is main text
FEW_STOP_WORDS = 0.1  # share of stop words below which prose is doubtful
STOP_WORDS_HIGH = 0.25
LEAST_FIT = 0.15      # share of a language's frequent words in a page written in it
LEAST_LETTERS = 0.4   # share of letters in prose of any language
CROSSING = 3          # extra distance, in blocks, to a neighbour in another section


@dataclass
class Block:
    """One block of text, its linked characters and where it stands."""

    furniture: bool
    article: bool
    section: int
    parts: list = field(default_factory=list)
    linked: int = 0
    text: str = ""
    lifted: int = 0  # articles around the block that stand in, or bear, a furniture name


def is_hidden(attributes: str) -> bool:
    return bool(HIDDEN.search(QUOTED.sub("''", attributes)) or HIDDEN_BY_VALUE.search(attributes))


def page_blocks(markup: str, lenient: bool = False) -> list[Block]:
    """The page's non-empty blocks in page order, white space folded.

    ``lenient`` lets forms, and names beside those of content, not mark page furniture.
    """
    blocks: list[Block] = []
    stack: list[tuple] = []  # (tag, furniture, named, lifted, article, section)
    furniture, named, lifted, article = False, False, 0, False
    section, sections, links, current, at = 0, 0, 0, None, 0
    opened: Counter = Counter()  # elements in the stack, by name
    furnishing = FURNITURE - WRAPPERS if lenient else FURNITURE

    def text(upto: int) -> None:
        nonlocal current
        if upto > at:
            if current is None:
                current = Block(furniture or named, article, section, lifted=lifted)
                blocks.append(current)
            piece = markup[at:upto]
            current.parts.append(piece)
            if links:
                current.linked += len(piece.strip())

    size = len(markup)
    while at < size:
        found = TAG.search(markup, at)
        if found is None:
            text(size)
            break
        text(found.start())
        at = found.end()
        name = found[2]
        if name is None:
            continue
        name = name.lower()
        if found[1]:
            if name == "a":
                links = max(0, links - 1)
            if name in BLOCK:
                current = None
            if opened[name]:
                while stack:
                    last = stack.pop()
                    opened[last[0]] -= 1
                    if last[0] == name:
                        break
                furniture, named, lifted, article, section = last[1:]
                if name in BLOCK:
                    links = 0
            continue
        if name == "br":
            if current is not None:
                current.parts.append(" ")
            continue
        if name in UNSEEN and not found[3].endswith("/"):
            if name == "head":
                # A page may leave </head> out: body text then starts at <body>.
                end = re.compile(r"</head\s*>|(?=<body\b)", re.IGNORECASE).search(markup, at)
            else:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(markup, at)
            at = end.end() if end else size
            continue
        if name == "a":
            links = 1
        if name in BLOCK:
            current = None
            links = 0 if name != "a" else links
        if name in VOID:
            continue
        if name in SELF_CLOSING and opened[name]:
            holders = SELF_CLOSING[name]
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    furniture, named, lifted, article, section = stack[depth][1:]
                    opened.subtract(entry[0] for entry in stack[depth:])
                    del stack[depth:]
                    break
                if stack[depth][0] in holders or (name == "p" and stack[depth][0] in BLOCK):
                    break
        if name in BLOCK or name in FURNITURE or found[3]:
            attributes = found[3]
            stack.append((name, furniture, named, lifted, article, section))
            opened[name] += 1
            names = " ".join("".join(m) for m in NAMING.findall(attributes)) if attributes else ""
            marks_article = name in ARTICLE or "articlebody" in attributes.lower()
            if (
                name in furnishing
                or (name == "header" and not article)
                or (attributes and is_hidden(attributes))
            ):
                furniture = True
            if names and name not in ("html", "body") and FURNITURE_NAMES.search(names):
                named = named or not (lenient and CONTENT_NAMES.search(names))
            if marks_article and named:
                named, lifted = False, lifted + 1
            article = article or marks_article
            if name in ("article", "main", "section", "div", "header", "table", "ul", "ol") or name in FURNITURE:
                sections += 1
                section = sections
    kept = []
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
        if block.text:
            kept.append(block)
    # The page's article is the outermost that holds prose.  Names do not count against
    # it; articles under further names are comments or teasers.
    articles = [b for b in kept if b.article and not b.furniture]
    prose = [b for b in articles if len(b.text) >= SHORT and b.linked <= MAX_LINKED * len(b.text)]
    level = min((b.lifted for b in prose or articles), default=0)
    for block in kept:
        block.furniture = block.furniture or block.lifted > level
    return kept


def extent(text: str) -> int:
    """Length of the text, in characters of an alphabet."""
    return len(text) if text.isascii() else len(text) + 2 * len(DENSE.findall(text))


def in_listed_language(blocks: list[Block]) -> bool:
    """Whether the prose of the page is in a language whose stop words are known."""
    prose = [b.text for b in blocks if not b.furniture and b.linked <= MAX_LINKED * len(b.text) and extent(b.text) >= SHORT]
    words = WORD.findall(" ".join(prose).lower())
    return any(sum(w in frequent for w in words) >= LEAST_FIT * len(words) for frequent in LANGUAGES)


def judge_alone(block: Block, marked: bool, listed: bool = True) -> bool | None:
    """First pass: True for main text, False for boilerplate, None if undecided.

    ``marked`` tells that the page marks its article; text outside is then
    boilerplate.  If the page's language is not ``listed``, stop words tell nothing
    and length and links decide.
    """
    size = extent(block.text)
    if block.furniture or (marked and not block.article):
        return False
    if block.linked > MAX_LINKED * len(block.text):
        return False
    if size < SHORT:
        return None
    words = WORD.findall(block.text.lower())
    share = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if share >= STOP_WORDS_HIGH or (size >= LONG and share >= FEW_STOP_WORDS):
        return True
    if not listed and sum(map(len, words)) >= LEAST_LETTERS * len(block.text):
        return True
    # Prose in a language without a word list still counts inside a marked article.
    return None if marked or share >= FEW_STOP_WORDS else False


def settle_by_neighbours(blocks: list[Block], labels: list[bool | None], marked: bool) -> list[bool]:
    """Second pass: undecided blocks take the label of the nearest decided one.

    A neighbour in another section of the page counts as ``CROSSING`` blocks
    further away; at equal distance main text wins.  In a page that marks its
    article, only blocks of the article are neighbours.  Without any decided
    neighbour a block is main text exactly inside a marked article.
    """
    nearest = [(float("inf"), marked)] * len(blocks)
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        distance, label, section = float("inf"), marked, None
        for i in order:
            if section is not None:
                distance += 1 + CROSSING * (blocks[i].section != section)
            section = blocks[i].section
            if labels[i] is not None and (not marked or (blocks[i].article and not blocks[i].furniture)):
                distance, label = 0, labels[i]
            if (distance, not label) < (nearest[i][0], not nearest[i][1]):
                nearest[i] = (distance, label)
    return [label if label is not None else near[1] for label, near in zip(labels, nearest)]


def is_prose(block: Block) -> bool:
    return extent(block.text) >= SHORT and block.linked <= MAX_LINKED * len(block.text)


def kept_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of main text, by both passes."""
    inside = [b for b in blocks if b.article and not b.furniture]
    # A marked article without prose is a teaser if there is prose elsewhere.
    marked = bool(inside) and (any(map(is_prose, inside)) or not any(is_prose(b) for b in blocks if not b.furniture))
    listed = marked or in_listed_language(blocks)
    labels = settle_by_neighbours(blocks, [judge_alone(b, marked, listed) for b in blocks], marked)
    return [b for b, keep in zip(blocks, labels) if keep]


def main_text(markup: str | None) -> str:
    """The main text of one page, one line per block; empty for null or none.

    If no prose is left, forms and doubtful names may have hidden it: the page is then read
    once more without them.
    """
    if not markup:
        return ""
    kept = kept_blocks(page_blocks(markup))
    if not any(map(is_prose, kept)):
        again = kept_blocks(page_blocks(markup, lenient=True))
        kept = again if any(map(is_prose, again)) else kept
    return "\n".join(b.text for b in kept)


@F.pandas_udf(StringType())
def _main_text(markup: pd.Series) -> pd.Series:
    return markup.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame, markup: str = "html", output: str = "text") -> DataFrame:
    """Add ``output``, the main text of the page in column ``markup``.

    A null or empty page, or one without main text, gives an empty text.  An
    existing column named ``output`` is replaced; all others are kept.
    """
    return pages.withColumn(output, _main_text(F.col(markup)))


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars (its code points)."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
