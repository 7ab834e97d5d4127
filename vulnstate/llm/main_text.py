"""Extracting a page's article by how much text its tag paths hold."""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)

#: Elements whose content is not markup.
RAW = frozenset("script style title textarea noscript template iframe xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run within a line of text and so don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold the article.
BESIDE = frozenset("head nav footer aside button select option dialog menu svg canvas object audio video".split())
#: Words in class, id and role names of what stands beside an article, alone or as part of a name such as site-header.
BESIDE_WORDS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|comments?|commentlist|disqus\w*|respond|replies|"
    r"sidebar|complementary|nav|navbar|navigation|menu|breadcrumbs?|footer|contentinfo|header|masthead|share|sharing|social|"
    r"related|recommended|newsletter|subscribe|signup|login|search|popup|modal|widgets?|pagination|pager|toolbar|skip\w*",
    re.IGNORECASE,
)
NOT_BESIDE = re.compile(r"(?:no|has|with|without|is)[-_]", re.IGNORECASE)
#: Words for what can be longer than the article and still is none: readers' comments and legal notices.
WORDY = frozenset("comment comments commentlist respond replies cookie cookies consent gdpr".split())
#: An open element that a new one of these ends, as authors leave out end tags.
CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
SCOPES = frozenset("html body table ul ol dl article main section div".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements of lists, tables and code, whose text is often too short to look like running text.
ITEMS = frozenset("li dt dd td th caption pre".split())
MARKS = re.compile(r"[.,;:!?。、，！？…]")


@dataclass
class Block:
    """A run of text between block-level tags: the tags above it, its text, and how much of it is links."""

    path: tuple[str, ...]
    text: str
    linked: int


@dataclass(eq=False)
class Aside:
    """An element that stands beside the article by its names, unless its text shows otherwise."""

    names: frozenset[str]
    outer: Aside | None
    holds_article: bool = False


@dataclass
class Piece:
    """Text between two tags, whether it is a link, and the innermost aside around it."""

    text: str
    linked: bool
    aside: Aside | None


#: The tags above a block and its pieces.
Pieces = tuple[tuple[str, ...], list[Piece]]


@lru_cache(maxsize=10_000)
def _beside_words(name: str) -> frozenset[str]:
    """The words in a class, id or role name that tell of something beside an article."""
    if NOT_BESIDE.match(name) or not re.fullmatch(r"[\w-]+", name):
        return frozenset()
    return frozenset(part.lower() for part in re.split(r"[-_]+", name) if BESIDE_WORDS.fullmatch(part))


def _attributes(source: str) -> dict[str, str]:
    """A tag's attributes by lower-case name; of repeated ones the first counts, as in browsers."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), "".join(values))
    return found


def _is_hidden(attributes: dict[str, str]) -> bool:
    """Whether an element's own attributes keep it from being shown."""
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden", "").strip().lower() == "true"
        or bool(NOT_DISPLAYED.search(attributes.get("style", "")))
    )


def _never_article(tag: str, attributes: dict[str, str], inside: bool) -> bool:
    """Whether an element can't hold the article, by its tag or because it is not shown."""
    if tag in ("html", "body", "main"):
        return False
    return tag in BESIDE or (tag == "header" and not inside) or _is_hidden(attributes)


def _beside_names(tag: str, attributes: dict[str, str], inside: bool, at: int) -> frozenset[str]:
    """The names by which an element seems to stand beside the article; each form has one by its place."""
    if tag in ("html", "body", "main", "article"):
        return frozenset()
    names = {f"form {at}"} if tag == "form" else set()
    for attribute in ("class", "id", "role"):
        for name in attributes.get(attribute, "").split():
            if _beside_words(name) and not (inside and "header" in name.lower()):
                names.add(name.lower())
    return frozenset(names)


def pieces(page: str) -> list[Pieces]:
    """The page's blocks of text in order, in pieces that know the asides around them."""
    found: list[Pieces] = []
    stack: list[tuple[str, bool, Aside | None]] = []
    parts: list[Piece] = []
    links = 0
    article_seen = False

    def end_block() -> None:
        nonlocal parts
        if parts:
            found.append((tuple(t for t, *_ in stack if t not in INLINE), parts))
            parts = []

    def close(depth: int) -> None:
        nonlocal links
        links -= sum(t == "a" for t, *_ in stack[depth:])
        del stack[depth:]

    def add(text: str) -> None:
        if text and not (stack and stack[-1][1]):
            parts.append(Piece(text, links > 0, stack[-1][2] if stack else None))

    at = 0
    while match := TAG.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        ends, attributes = match[1] or match[4], match[3] or match[6] or ""
        if tag == "br" or (tag in VOID and tag not in INLINE):
            add(" ") if tag == "br" else end_block()
            continue
        if tag not in INLINE:
            end_block()
        if ends:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), -1)
            if depth >= 0:
                close(depth)
            continue
        if tag in RAW:
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
            continue
        if tag in VOID:
            continue
        ended = CLOSED_BY.get(tag, ()) if tag not in INLINE else ()
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in ended or (stack[k][0] == "p" and tag not in INLINE):
                close(k)
                break
            if stack[k][0] in SCOPES:
                break
        _, never, aside = stack[-1] if stack else ("", False, None)
        if not never and (attributes or tag in BESIDE or tag in ("header", "form")):
            inside = any(t in ("article", "main") for t, *_ in stack)
            named = _attributes(attributes)
            never = _never_article(tag, named, inside)
            if not never and (names := _beside_names(tag, named, inside, at)):
                aside = Aside(names, aside)
        if not never and (tag == "main" or (tag == "article" and not article_seen)):
            article_seen = True
            around = aside
            while around:
                around.holds_article = True
                around = around.outer
        stack.append((tag, never, aside))
        links += tag == "a"
    add(page[at:])
    end_block()
    return found


def join_pieces(found: list[Pieces], left_out: frozenset[Aside] = frozenset()) -> list[Block]:
    """The blocks that the pieces make up, without those directly in an aside of ``left_out``."""
    joined = []
    for path, parts in found:
        kept = [p for p in parts if p.aside not in left_out] if left_out else parts
        text = " ".join(entities.unescape("".join(p.text for p in kept)).split())
        if text:
            joined.append(Block(path, text, sum(len(p.text) for p in kept if p.linked)))
    return joined


def true_asides(found: list[Pieces], share: float) -> frozenset[Aside]:
    """The asides that do stand beside the article.

    Names mislead: themes call the wrapper of a whole page content-sidebar-wrap, or each
    paragraph's box a widget. A name is void on a page where the elements that bear it hold
    most of the running text, which is the text on paths that score at least ``share`` of the
    best one; names of comments and legal notices must hold nearly all of it, and no article
    element may have text outside them. Another name of such an element still counts if it
    has a word of its own. An element around the main element or the first article is no
    aside; later articles can be comments or teasers.
    """
    chains: dict[Aside, list[Aside]] = {}
    for _, parts in found:
        for piece in parts:
            if piece.aside and piece.aside not in chains:
                chain, around = [], piece.aside
                while around:
                    chain.append(around)
                    around = around.outer
                chains[piece.aside] = chain
    if not chains:
        return frozenset()
    scores = path_scores(join_pieces(found))
    least = share * max(scores.values(), default=0)
    total, held, article = 0, dict.fromkeys(chains, 0), False
    for path, parts in found:
        if scores.get(path, -1) >= least and not (path and path[-1] in HEADINGS):
            for piece in parts:
                size = 0 if piece.linked else len(piece.text.strip())
                total += size
                if piece.aside:
                    held[piece.aside] += size
                if size and "article" in path and all(a.holds_article for a in chains.get(piece.aside, ())):
                    article = True
    by_name: dict[str, int] = {}
    for aside, size in held.items():
        for name in frozenset().union(*(a.names for a in chains[aside])):
            by_name[name] = by_name.get(name, 0) + size
    wordy = {name for name in by_name if _beside_words(name) & WORDY}
    void = {name for name, size in by_name.items() if size > total * (0.9 if name in wordy else 0.5) and not (article and name in wordy)}

    def is_beside(aside: Aside) -> bool:
        if aside.holds_article:
            return False
        misleading = aside.names & void
        words = frozenset().union(*map(_beside_words, misleading))
        return not misleading or any(not _beside_words(name) <= words for name in aside.names - misleading)

    return frozenset(inner for inner, chain in chains.items() if any(map(is_beside, chain)))


def blocks(page: str, share: float = 0.3) -> list[Block]:
    """The page's blocks of text in order, without what stands beside the article."""
    found = pieces(page)
    return join_pieces(found, true_asides(found, share))


def path_scores(found: list[Block]) -> dict[tuple[str, ...], float]:
    """How much each tag path looks like running text.

    Per path, the text length and the punctuation marks are divided by its number of
    blocks. Both ratios are laid along the page and smoothed over neighbouring blocks, so
    that a heading between paragraphs gains and a lone long line loses; their geometric
    mean, less the share of links, is averaged per path again.
    """
    totals: dict[tuple[str, ...], list[float]] = {}
    for block in found:
        total = totals.setdefault(block.path, [0, 0, 0, 0])
        for k, value in enumerate((1, len(block.text), len(MARKS.findall(block.text)), min(block.linked, len(block.text)))):
            total[k] += value
    lengths = [totals[b.path][1] / totals[b.path][0] for b in found]
    marks = [totals[b.path][2] / totals[b.path][0] for b in found]

    def smooth(values: list[float]) -> list[float]:
        padded = [values[0], *values, values[-1]]
        return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)]

    scores: dict[tuple[str, ...], float] = {}
    for block, length, mark in zip(found, smooth(lengths), smooth(marks), strict=True):
        count, chars, _, linked = totals[block.path]
        scores[block.path] = scores.get(block.path, 0) + sqrt(length * (mark + 0.1)) * (1 - linked / chars) / count
    return scores


def main_text(page: str | None, share: float = 0.3) -> str:
    """The article's blocks, joined by an empty line; an empty string if there is none.

    Paths that score at least ``share`` of the best one hold content. What else stands in
    the element that holds them all (the enclosing article or else main element, if any)
    belongs to it: headings, lists and short paragraphs, but no paths of lower score that
    are mostly links, such as menus and lists of related stories. Of a main element around
    the article, the page's title and content are kept too. If only the body holds them all, the
    article reaches from the first to the last block of content, with the lists, tables and
    code that adjoin these; blocks that are mostly links are left out of it.
    """
    found = blocks(page or "", share)
    if not found:
        return ""
    scores = path_scores(found)
    best = max(scores.values())
    content = [path for path, score in scores.items() if score >= share * best]
    top = max(scores, key=scores.__getitem__)
    holder = next((top[: top.index(tag) + 1] for tag in ("article", "main") if tag in top), ())
    if not holder:
        depth = 0
        while all(len(p) > depth + 1 and p[depth] == content[0][depth] for p in content):
            depth += 1
        holder = content[0][:depth]
    if holder and holder[-1] not in ("html", "body"):
        around = holder[: holder.index("main") + 1] if "main" in holder else holder
        title = {path for path in scores if path and path[-1] == "h1"}
        inside = [b for b in found if b.path[: len(holder)] == holder or (b.path[: len(around)] == around and b.path in title.union(content))]
        return "\n\n".join(b.text for b in _without_links(inside, frozenset(content)))
    return "\n\n".join(b.text for b in _without_holder(found, frozenset(content)))


def _without_links(found: list[Block], content: frozenset[tuple[str, ...]]) -> list[Block]:
    """The blocks without paths that are mostly links and hold no content, and without headings of nothing else.

    A heading's part of the page ends at the next one of its level or above. If only
    headings would be left, the article is a list of links and stays whole.
    """
    linked: dict[tuple[str, ...], int] = {}
    for block in found:
        linked[block.path] = linked.get(block.path, 0) + 2 * min(block.linked, len(block.text)) - len(block.text)
    kept: list[Block] = []
    # By heading level: whether the part below the place reached has text that stays, or links that go.
    stays, goes = [False] * 7, [False] * 7
    for block in reversed(found):
        is_link = block.path not in content and linked[block.path] > 0
        if block.path and block.path[-1] in HEADINGS:
            level = int(block.path[-1][1])
            if level == 1 or stays[level] or not (goes[level] or is_link):
                kept.append(block)
            stays[level:], goes[level:] = [False] * (7 - level), [False] * (7 - level)
        elif is_link:
            goes = [True] * 7
        else:
            stays = [True] * 7
            kept.append(block)
    return kept[::-1] if any(b.path[-1] not in HEADINGS for b in kept) else found


def _without_holder(found: list[Block], content: frozenset[tuple[str, ...]]) -> list[Block]:
    """The blocks of an article that no element of its own encloses, and all headings."""

    def is_text(block: Block) -> bool:
        return 2 * block.linked <= len(block.text)

    def adjoins(block: Block) -> bool:
        return any(tag in HEADINGS or tag in ITEMS for tag in block.path) and is_text(block)

    places = [k for k, block in enumerate(found) if block.path in content]
    first, last = places[0], places[-1]
    while first > 0 and adjoins(found[first - 1]):
        first -= 1
    while last + 1 < len(found) and adjoins(found[last + 1]):
        last += 1
    return [
        block
        for k, block in enumerate(found)
        if block.path in content or (block.path and block.path[-1] in HEADINGS) or (first <= k <= last and is_text(block))
    ]


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page; NULL and empty pages have an empty text.

    Each page is read whole and by itself: repeated rows give the same text, and nothing is
    shuffled.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for each in batches:
            yield each.map(main_text)

    return pages.withColumn(name, extract(F.coalesce(F.col(html), F.lit(""))))
