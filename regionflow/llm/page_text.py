"""Main text of web pages by deducing each host's page template.

Tags and pieces of text are tokens. Tokens that occur equally often in every page
of a host share an occurrence vector and form an equivalence class. Classes with
enough tokens and pages are the host's template; a host with several page layouts
has classes of each. Template text outside articles is dropped, slots inside menus,
headers, footers, side bars, notices, adverts, forms and comments are dropped as
well, and what the other slots hold is the page's text. If that leaves nothing, as
on a host that repeats one page, template text counts as the page's own.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.llm.staging import staged

_PARTS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|\Z)|<![^>]*>|<\?[^>]*>", re.S | re.I)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "iframe", "svg", "menu", "dialog"}
_ASIDE_WORD = (r"(?:ad|ads|advert\w*|banner|promo\w*|sponsor\w*|nav\w*|menu|header|footer|sidebar|cookie\w*|notice|consent"
               r"|popup|newsletter|subscribe|share|social|related|comments?|breadcrumbs?)")
_ASIDE_NAMES = re.compile(rf"(?:^|[\s_-]){_ASIDE_WORD}(?:$|[\s_-])", re.I)
#: Inside an article such a word must be the whole name, or be followed by a word for a part of a page.
_ASIDE_PARTS = re.compile(rf"(?:^|\s){_ASIDE_WORD}(?:[_-](?:area|articles|bar|block|box|buttons?|container|form|links?|list|posts?"
                          r"|section|widget|wrapper))?(?:$|\s)", re.I)
_INLINE = {"a", "abbr", "audio", "b", "bdi", "bdo", "big", "button", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "iframe", "img", "input", "ins", "kbd", "label", "mark", "output", "picture", "q", "rp", "rt", "ruby", "s", "samp",
           "select", "small", "source", "span", "strong", "sub", "sup", "svg", "time", "tt", "u", "var", "video", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def page_parts(page: str | None) -> Iterator[tuple[str, str, str]]:
    """(kind, name, value) of a page in order: open and close tags with their class names, and text."""
    at, page = 0, page or ""
    for m in _PARTS.finditer(page):
        if m.start() > at:
            yield "text", "", page[at:m.start()]
        if m[3]:
            yield "close" if m[2] else "open", m[3].lower(), " ".join("".join(x) for x in _NAMED.findall(m[4] or ""))
        at = m.end()
    if at < len(page):
        yield "text", "", page[at:]


def _token(kind: str, name: str, value: str) -> str:
    """Name of a template token; text stands as a digest of its words."""
    if kind == "text":
        return "=" + hashlib.blake2b(" ".join(value.split()).encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()
    return f"{'/' if kind == 'close' else ''}{name}.{value}"


def templates(pages: DataFrame, least_pages: int = 5, least_tokens: int = 3, least_share: float = 0.2) -> DataFrame:
    """(host, tokens): the template of each host that has at least ``least_pages`` different pages.

    A class must be in ``least_share`` of the host's pages, so that every common
    layout has its classes. Its occurrence vector is held as a sum of hashes, so a
    host with most pages is added up like any other.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, page, token, n) for host, page, text in zip(batch["host"], batch["page_id"], batch["html"])
                    for token, n in Counter(_token(*p) for p in page_parts(text) if p[0] != "text" or p[2].strip()).items()]
            yield pd.DataFrame(rows, columns=["host", "page_id", "token", "n"])

    seen = pages.mapInPandas(count, "host string, page_id long, token string, n long")
    vectors = seen.groupBy("host", "token").agg(
        F.count("*").alias("n_pages"), F.sum(F.xxhash64("page_id", "n").cast("decimal(38,0)")).alias("vector"))
    hosts = pages.groupBy("host").agg(F.count("*").alias("all_pages"), F.count_distinct(F.xxhash64("html")).alias("different"))
    classes = (vectors.join(hosts.where(F.col("different") >= least_pages), "host")
               .where((F.col("n_pages") >= least_pages) & (F.col("n_pages") >= least_share * F.col("all_pages")))
               .groupBy("host", "vector").agg(F.collect_set("token").alias("tokens"))
               .where(f"size(tokens) >= {least_tokens}"))
    return classes.groupBy("host").agg(F.array_sort(F.flatten(F.collect_list("tokens"))).alias("tokens"))


def _holders(parts: list[tuple[str, str, str]]) -> set[int]:
    """Places of the open tags around a page's article, which no name may drop.

    The article is the article or main element with the most text of its own. A
    page without these has one if a single named element holds most of its text.
    """
    within, size, around, all_text = [], Counter(), {}, 0
    for at, (kind, name, value) in enumerate(parts):
        if kind == "text":
            n = len("".join(value.split()))
            all_text += n
            if inner := next((x for x in reversed(within) if x[2]), None):
                size[inner[2], inner[0]] += n
        elif kind == "open" and name not in _VOID:
            named = bool(value and _ASIDE_NAMES.search(value))
            rank = ("article" if name in ("article", "main") else "tag" if name in _ASIDE and name != "form"
                    else "named" if named or name == "form" else "")
            if rank or name not in _INLINE and name != "p":
                around[at] = within[-1][0] if within else None
                within.append((at, name, rank))
        elif kind == "close" and any(x[1] == name for x in within):
            while within.pop()[1] != name:
                pass
    for rank, least in (("article", 0), ("named", all_text / 2)):
        n, at = max(((n, at) for (r, at), n in size.items() if r == rank), default=(0, None))
        if n > least:
            holders = set()
            while at is not None:
                holders.add(at)
                at = around[at]
            return holders
    return set()


def slot_text(page: str | None, template: set[str]) -> str:
    """Text of a page's open slots, one line per block; an unknown template leaves the elements' names to judge by."""
    blocks, words, within, aside = [], [], [], 0

    def end_block() -> None:
        if line := " ".join(html.unescape("".join(words)).split()):
            blocks.append(line)
        words.clear()

    def in_article() -> bool:
        return any(x in ("article", "main") for x, _ in within)

    parts = list(page_parts(page))
    holders = _holders(parts)
    for at, (kind, name, value) in enumerate(parts):
        if kind == "text":
            own = in_article() or not value.strip()
            if not aside and (own or _token(kind, name, value) not in template):
                words.append(value)
            continue
        if name not in _INLINE and not aside:
            end_block()
        if name in _VOID:
            continue
        if kind == "open":
            names = _ASIDE_PARTS if value and in_article() else _ASIDE_NAMES
            out = at not in holders and (name in _ASIDE or bool(value and names.search(value)))
            if out or aside or name not in _INLINE and name != "p":
                within.append((name, out))
                aside += out
        elif any(x == name for x, _ in within):
            while within:
                last, out = within.pop()
                aside -= out
                if last == name:
                    break
    end_block()
    return "\n".join(blocks) or (slot_text(page, set()) if template else "")


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; a null or empty page has an empty text.

    Repeated rows and ids are read one by one, and an empty table gives an empty result.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#:]+)", 1), F.lit(""))
    known = pages.select("page_id", "url", "html", host.alias("host"))
    learned = staged(templates(known), "page-templates")

    @F.pandas_udf("string")
    def extract(pages: pd.Series, tokens: pd.Series) -> pd.Series:
        sets: dict[tuple, set[str]] = {}
        out = []
        for page, found in zip(pages, tokens):
            key = () if found is None else tuple(found)
            out.append(slot_text(page, sets.setdefault(key, set(key))))
        return pd.Series(out, dtype=object)

    return known.join(learned, "host", "left").select("page_id", "url", extract("html", "tokens").alias("text"))
