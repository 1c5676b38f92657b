"""The main text of web pages, cut from the rest by a minimum cut over their blocks."""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Comments, elements whose content is no text of the page, tags, and declarations.
#: A quote opens a string right after an equals sign only.
MARKUP = re.compile(
    r"<!--.*?(?P<end>-->|\Z)"
    r"|<(script|style|title|template|noscript|svg|iframe|object|textarea|select|math|canvas|audio|video)\b[^>]*>.*?(?P<close></\2\s*>|\Z)"
    r"|<(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?)*)>|<[!?][^>]*>",
    re.S | re.I,
)
#: The begin of a tag that never ends: what follows is no text.
UNENDED = re.compile(r"<[a-zA-Z/!?]")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these kinds.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BESIDE_TAGS = set("nav footer aside menu dialog button".split())
#: These are beside the text too, but may as well hold a whole page.
WRAPPING_TAGS = set("form fieldset".split())
MAIN_TAGS = set("article main".split())
NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Whole names, alone or with a word that says which one or of what kind: no-sidebar and entry-header aren't among them.
_WHOLE = r"(?:^|\s)(?:(?:site|global|main|primary|secondary|top|bottom|mobile|social|cookie)[_-]+)?(?:%s)(?:[_-]+(?:area|list|bar|box|menu|links?|buttons?|items?|widgets?|slot|unit|banner|body|form))*(?=$|\s)"
BESIDE_NAMES = re.compile(_WHOLE % (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|overlay|sidebar|side|widget|menu|nav\w*|breadcrumbs?"
    r"|masthead|header|footer|foot|copyright|legal|share|sharing|social|newsletter|subscribe|signup|login|search|toolbar|pagination|pager|contentinfo|complementary"
), re.I)
#: Parts that often consist of articles of their own.
OTHER_ARTICLES = re.compile(_WHOLE % r"comments?|respond|responses?|discuss\w*|replies|reply|disqus|related|recommended", re.I)
#: How sure a part is beside the text: an article inside clears a loose mark.
LOOSE, FIRM = 1, 2
#: What speaks for a block being main text, in log odds.
WEIGHTS = {"start": -0.5, "main": 3.0, "beside": -8.0, "paragraph": 1.5, "heading": 1.0, "item": 0.6, "words": 1.5, "links": -3.0}
#: Items of lists and tables are short by nature, which doesn't speak against them.
ITEMS = set("li td th dt dd caption".split())
#: What it costs to part neighbours, and blocks of one parent.
ADJACENT, SIBLING = 0.3, 0.7


class Block:
    """A run of text without a block boundary, with what its place in the page says of it."""

    __slots__ = ("text", "links", "main", "beside", "tag", "parent")

    def __init__(self, stack: list[tuple]):
        self.text, self.links = [], 0
        _, self.main, beside, _ = stack[-1]
        self.beside = beside > 0
        own = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] not in INLINE), 0)
        self.tag, self.parent = stack[own][0], stack[max(own - 1, 0)][3]


def blocks_of(page: str) -> list[Block]:
    """The page's blocks with text, in order. Missing end tags are made up for as browsers do."""
    stack = [("", False, 0, 0)]  # tag, within main text, how surely beside it, number
    blocks: list[Block] = []
    current, at, number = None, 0, 0

    def add(text: str) -> None:
        nonlocal current
        if text:
            if current is None:
                current = Block(stack)
                blocks.append(current)
            current.text.append(text)
            if any(entry[0] == "a" for entry in stack):
                current.links += len(text)

    last = page.rfind(">") + 1  # no tag ends after it, so none is looked for there
    for match in MARKUP.finditer(page, 0, last):
        add(page[at : match.start()])
        at = match.end() if "" not in (match["end"], match["close"]) else len(page)
        if match["tag"] is None:
            continue
        tag = match["tag"].lower()
        if tag not in INLINE:
            current = None
        if match["slash"]:
            place = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if place:
                del stack[place:]
        elif tag not in VOID:
            if tag not in INLINE:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] in ENDS.get(tag, ()):
                        del stack[k:]
                        break
                    if stack[k][0] not in INLINE:
                        break
            names = " ".join(name.strip("\"'") for name in NAME.findall(match["rest"])) if match["rest"] else ""
            _, main, beside, _ = stack[-1]
            if tag in ("html", "body", *MAIN_TAGS):
                # A wrapper's mark says nothing of the main text in it; articles within an article are teasers or comments.
                if tag == "main" or tag == "article" and beside == LOOSE and all(entry[0] != "article" for entry in stack):
                    beside = 0
            elif tag in BESIDE_TAGS or OTHER_ARTICLES.search(names):
                beside = FIRM
            elif tag in WRAPPING_TAGS or tag == "header" and not main or BESIDE_NAMES.search(names):
                beside = max(beside, LOOSE)
            number += 1
            stack.append((tag, main or tag in MAIN_TAGS, beside, number))
    unended = UNENDED.search(page, max(at, last))
    add(page[at : unended.start() if unended else len(page)])
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.text)).split())
    return [block for block in blocks if block.text]


def log_odds(block: Block) -> float:
    """How much more likely a block is main text than not, by itself."""
    odds = WEIGHTS["start"] + WEIGHTS["words"] * min(1.0, len(block.text) / 200) + WEIGHTS["links"] * min(1.0, block.links / len(block.text))
    odds += WEIGHTS["main"] * block.main + WEIGHTS["beside"] * block.beside
    odds += WEIGHTS["item"] * (block.tag in ITEMS)
    return odds + WEIGHTS["paragraph"] * (block.tag == "p") + WEIGHTS["heading"] * (block.tag[:1] == "h" and block.tag[1:].isdigit())


def minimum_cut(supplies: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest edges are cut.

    A node of positive supply hangs on the source with that capacity, one of
    negative supply on the sink; ``edges`` hold both ways. In each phase all
    nodes get their distance from the source, and flow is sent along shortest
    paths until each is blocked, so a phase takes about one pass over the edges.
    """
    n = len(supplies)
    rest: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, capacity in edges:
        rest[a][b] = rest[a].get(b, 0.0) + capacity
        rest[b][a] = rest[b].get(a, 0.0) + capacity
    left, least = list(supplies), 1e-9
    while True:
        distance = {k: 0 for k in range(n) if left[k] > least}
        queue, sinks = deque(distance), False
        while queue:
            node = queue.popleft()
            sinks = sinks or left[node] < -least
            for other, capacity in rest[node].items():
                if capacity > least and other not in distance:
                    distance[other] = distance[node] + 1
                    queue.append(other)
        if not sinks:
            return [k in distance for k in range(n)]
        untried = [iter(list(rest[k])) if k in distance else iter(()) for k in range(n)]
        for source in [k for k, far in distance.items() if far == 0]:
            path = [source]
            while path and left[source] > least:
                node = path[-1]
                if left[node] < -least:
                    steps = list(zip(path, path[1:]))
                    flow = min(-left[node], left[source], *(rest[a][b] for a, b in steps))
                    left[source] -= flow
                    left[node] += flow
                    for a, b in steps:
                        rest[a][b] -= flow
                        rest[b][a] += flow
                    # Go on from before the first edge that is full now.
                    full = next((k for k, (a, b) in enumerate(steps) if rest[a][b] <= least), len(steps))
                    del path[full + 1 :]
                    continue
                onward = next((other for other in untried[node] if rest[node][other] > least and distance[other] == distance[node] + 1), None)
                if onward is None:
                    path.pop()
                else:
                    path.append(onward)


def main_text(page: str) -> str:
    """The main text of a page: its blocks in order, joined by spaces."""
    blocks = blocks_of(page)
    edges = [(k, k + 1, ADJACENT) for k in range(len(blocks) - 1)]
    latest: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if block.parent in latest:
            edges.append((latest[block.parent], k, SIBLING))
        latest[block.parent] = k
    kept = minimum_cut([log_odds(block) for block in blocks], edges)
    return " ".join(block.text for block, keep in zip(blocks, kept) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column("html")]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.record_batch(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars.

    A null or empty html has an empty text. Pages are taken whole and each by
    itself, repeated or not; columns besides page_id, url and html are not read.
    """
    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
