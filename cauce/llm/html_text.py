"""Main texts of web pages by deducing the template that pages of one host share.

A page's tokens are its container tags and, outside the elements that HTML names as the article, its
blocks of text, each with its place in the markup. Tokens that occur alike on the host's pages form an
equivalence class, recognised by a hash of their occurrence vectors that Spark sums without bringing
a host's pages together. Classes found on most pages nest into the host's template: containers are
its slots, and blocks of text its constant parts, such as a menu in plain ``div`` elements. The slot
that holds the varying text is extracted from every page, without the containers that hold constants.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Container, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from .frames import Carried

#: Elements whose content is no text of the page.
UNSEEN = "script|style|template|noscript|iframe|object|svg|math|canvas|audio|video|select|textarea|title"
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({UNSEEN})\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
CONTAINERS = frozenset("body main article section div nav header footer aside form dialog menu table ul ol dl figure fieldset".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre address tr td th caption figcaption hr details summary head html".split())
#: Elements that are not the article, and classes, ids and roles that mark others as such.
APART = frozenset("nav footer aside dialog menu button".split())
APART_NAMES = re.compile(
    r"ads?|advert\w*|banner|cookies?|consent|notice|sidebar|menu|nav\w*|breadcrumbs?|comments?|share|social|promo\w*|sponsor\w*|newsletter|related|popup|modal|footer|masthead",
    re.IGNORECASE,
)
#: Parts of such names, as in ``comment-list``, and parts that say something else of an element.
NAME_PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
STATES = frozenset("has with without no not is open closed enabled disabled".split())
PAGE_PARTS = re.compile(r"(?:site|page|top|global)[-_]?(?:header|bar|nav|links)", re.IGNORECASE)
#: Elements that no class, id or role marks.
WHOLE = frozenset("html head body main article".split())
NAMED = re.compile(r">(?:article|main)(?![^.>])")
DIGITS = re.compile(r"\d+")
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
LISTS, CELLS = frozenset("ul ol menu dl table".split()), frozenset("table td th".split())
#: Open elements that a start tag ends, as their own end tags may be left out.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements beyond which an end tag does not reach, where these are not all but a table.
HELD = dict.fromkeys(("li", "dt", "dd"), LISTS | CELLS) | dict.fromkeys(("table", "tr", "td", "th", "caption"), frozenset(["table"]))


def names_other(name: str, element: str) -> bool:
    """Whether a class, id or role says that an element is not the article. The first or last part of a
    longer name is enough on a container."""
    if APART_NAMES.fullmatch(name):
        return True
    parts = NAME_PARTS.split(name)
    if element not in CONTAINERS or STATES.intersection(p.lower() for p in parts):
        return False
    return bool(PAGE_PARTS.fullmatch(name) or APART_NAMES.fullmatch(parts[0]) or APART_NAMES.fullmatch(parts[-1]))


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``token`` names the containers down to it, and ``places`` tells where each starts.

    ``marked``: its attributes, or being a form, say that it is not the article; ``apart``: it is
    inside an element that never is. ``letters`` counts the text inside.
    """

    name: str
    above: Element | None
    token: str
    places: dict[str, int]
    marked: bool = False
    apart: bool = False
    letters: int = 0
    shown: bool = True

    def within(self, names: Container[str], beyond: Container[str] = ()) -> Element | None:
        """The innermost of the open elements called one of ``names``, as far as the first in ``beyond``."""
        at = self
        while at.above:
            if at.name in names:
                return at
            if at.name in beyond:
                return None
            at = at.above
        return None


def text_blocks(page: str) -> list[tuple[dict[str, int], str]]:
    """(open containers and where each starts, text) of every block outside the parts that are not the article.

    A marked element that holds most of the text is the page's wrapper and stays.
    """
    root = here = Element("", None, "", {})
    elements: list[Element] = []
    blocks: list[tuple[Element, str]] = []
    words: list[str] = []
    last = 0
    for tag in [*MARKUP.finditer(page), None]:
        if not here.apart:
            words.append(page[last : tag.start() if tag else len(page)])
        last = tag.end() if tag else last
        name = (tag[3] or "").lower() if tag else "html"
        if name == "br":
            words.append(" ")
        if name not in BLOCKS and name != "button":
            continue
        if text := " ".join(html.unescape("".join(words)).split()):
            blocks.append((here, text))
        words = []
        if tag is None:
            break
        if tag[2]:
            if ended := here.within({name}, HELD.get(name, CELLS)):
                here = ended.above
            continue
        if here.name == "p" and name != "button":
            here = here.above
        if name in ENDED and (ended := here.within(ENDED[name], LISTS)):
            here = ended.above
        if name == "hr":
            continue
        values = {key.lower(): value.strip("\"'").split() for key, value in ATTRIBUTE.findall(tag[4])} if tag[4] else {}
        token, places = here.token, here.places
        if name in CONTAINERS:
            label = next((values[key][0] for key in ("class", "id") if values.get(key)), "")
            token = f"{token}>{name}{'.' + label if label else ''}"
            places = places | {token: tag.start()}
        marked = name == "form" or name not in WHOLE and any(names_other(v, name) for key in ("class", "id", "role") for v in values.get(key, ()))
        apart = here.apart or name in APART or name == "header" and not here.within({"article", "main"})
        here = Element(name, here, token, places, marked, apart)
        elements.append(here)
    for element, text in blocks:
        element.letters += len(text)
    for element in reversed(elements):
        element.above.letters += element.letters
    for element in elements:
        element.shown = element.above.shown and not (element.marked and 2 * element.letters <= root.letters)
    return [(element.places, text) for element, text in blocks if element.shown]


def constant(path: dict[str, int], text: str) -> str | None:
    """The token of a block of text that may belong to the template: its container and a hash of its
    text, digits taken as equal. None inside an element that HTML names as the article."""
    place = next(reversed(path), "")
    if NAMED.search(place):
        return None
    return f"{place}\t{hashlib.blake2b(DIGITS.sub('0', text).encode('utf-8', 'replace'), digest_size=8).hexdigest()}"


def tokens_of(blocks: list[tuple[dict[str, int], str]]) -> dict[str, tuple[int, int]]:
    """For each token of a page, how often it occurs and the letters of text inside."""
    places, letters = defaultdict(set), defaultdict(int)
    for number, (path, text) in enumerate(blocks):
        for token, start in path.items():
            places[token].add(start)
            letters[token] += len(text)
        if token := constant(path, text):
            places[token].add(number)
            letters[token] += len(text)
    return {token: (len(places[token]), letters[token]) for token in places}


def slot(found: dict[str, int]) -> str:
    """The template's slot for the text: the article if there is one, else the innermost container that
    holds nine tenths of what the outermost holds."""
    named = [t for t in found if t.rpartition(">")[2].split(".")[0] in ("article", "main")]
    if named:
        return max(named, key=lambda t: (found[t], -len(t), t))
    most = max(found.values(), default=0)
    return max((t for t in found if 10 * found[t] >= 9 * most), key=lambda t: (t.count(">"), t), default="")


def template(tokens: list[Row]) -> tuple[str, list[str]]:
    """The slot of a host's template for the text, and the template's constant blocks.

    The containers' letters count without the constants inside them, so a long menu draws no slot.
    """
    found = {r["token"]: r["letters"] for r in tokens if r["token"] and not r["constant"]}
    constants = {r["token"]: r["letters"] for r in tokens if r["constant"]}
    for token, letters in constants.items():
        steps = token.split("\t")[0].split(">")
        for n in range(2, len(steps) + 1):
            if (above := ">".join(steps[:n])) in found:
                found[above] -= letters
    return slot(found), list(constants)


def main_text(page: str, place: str | None, constants: Container[str]) -> str:
    """Text of the template's slot, or of the page's own slot where the page does not have it.

    A container goes if constants make up half of the text directly in it or more, so a sentence that
    articles share stays with them. A page with nothing else is kept whole.
    """
    blocks = text_blocks(page)
    if constants:
        whole, fixed = defaultdict(int), defaultdict(int)
        own = [next(reversed(path.values()), 0) for path, _ in blocks]
        for start, (path, text) in zip(own, blocks, strict=True):
            whole[start] += len(text)
            fixed[start] += len(text) if constant(path, text) in constants else 0
        blocks = [block for start, block in zip(own, blocks, strict=True) if 2 * fixed[start] < whole[start]] or blocks
    if not any(place in path for path, _ in blocks):
        place = slot({token: letters for token, (_, letters) in tokens_of(blocks).items() if "\t" not in token})
    return "\n\n".join(text for path, text in blocks if place in path or not place)


TOKENS = pa.schema([("host", pa.string()), ("page", pa.int64()), ("token", pa.string()), ("times", pa.int64()), ("letters", pa.int64())])


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]*)", 1))


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", share: float = 0.5, constant_share: float = 0.8
) -> DataFrame:
    """The other columns with ``text``, the page's article without navigation, notices and the like.

    White space inside a block becomes one blank, and blocks are joined by an empty line. A host's
    template holds the containers that at least ``share`` of its pages have in common and, for hosts of
    three pages or more, the blocks of text that ``constant_share`` have. Null and empty pages give an
    empty text, repeated rows equal texts, and an empty table an empty one; a page without a host, or
    unlike its host's others, is judged by itself.
    """
    carried = Carried(pages, id_col, html_col)
    texts = carried.frame.select("row_id", "text", host(F.col(f"rest.c{carried.names.index(url_col)}")).alias("host"), "rest")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"host": h, "page": i, "token": t, "times": n, "letters": c}
                for h, i, p in zip(batch["host"].to_pylist(), batch["row_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                for t, (n, c) in tokens_of(text_blocks(p or "")).items()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=TOKENS)

    hosted = texts.where("host <> ''")
    # Sums of 31-bit hashes can't overflow, and unlike exclusive or they don't cancel out for repeated rows.
    vectors = (
        hosted.select("host", "row_id", "text").mapInArrow(tokens, "host string, page long, token string, times long, letters long")
        .groupBy("host", "token")
        .agg(F.sum(F.pmod(F.xxhash64("page", "times"), F.lit(1 << 31))).alias("vector"), F.count("*").alias("pages"), F.max("times").alias("times"), F.sum("letters").alias("letters"))
    )
    # Only tokens of most pages go on, so what one host brings together is no more than a few pages hold.
    fixed = F.col("token").contains("\t")
    common = F.when(fixed, (F.col("pages") >= constant_share * F.col("all")) & (F.col("all") >= 3)).otherwise(F.col("pages") >= share * F.col("all"))
    classes = (
        vectors.join(hosted.groupBy("host").agg(F.count("*").alias("all")), "host").where(common)
        .groupBy("host", "vector", "pages")
        .agg(F.max("times").alias("times"), F.collect_list(F.struct("token", "letters", fixed.alias("constant"))).alias("tokens"))
    )
    valid = classes.select("host", F.filter("tokens", lambda t: t["constant"] | (F.col("times") == 1)).alias("tokens"))
    choose = F.udf(lambda tokens: template(tokens), "slot string, constants array<string>")
    templates = valid.groupBy("host").agg(choose(F.flatten(F.collect_list("tokens"))).alias("template"))
    joined = texts.join(templates, "host", "left").select("rest", "text", "template.*")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("text", "slot", "constants"))
            texts = [main_text(p or "", place, frozenset(constants or ())) for p, place, constants in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["rest"], pa.array(texts, pa.string())], ["rest", "text"])

    out = joined.mapInArrow(extract, f"rest {joined.schema['rest'].dataType.simpleString()}, text string")
    return carried.restore(out, text=F.col("text"))
