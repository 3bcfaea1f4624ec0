"""Main text of web pages, by the template that pages of a host share.

Elements and texts of all pages of a host that occur equally often on each
page belong to one equivalence class. Classes found on most pages are the
host's template, and texts in them are furniture, as is what stands in
elements such as nav. All other text is the article's; where article or main
elements hold most of it, what stands outside them goes too.
"""

import re
from collections import Counter, defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.llm import tables

#: Pages that one template is deduced from, about; larger hosts are dealt into parts of this size.
TEMPLATE_PAGES = 200

#: The hosts with most pages, so many at most, are dealt over several tasks. The list is broadcast; it never
#: changes how many pages a task holds.
MOST_CROWDED = 10_000

#: A class belongs to the template if it is found on this share of the pages.
LEAST_SUPPORT = 0.5

#: Fewer different pages don't show which texts are the template's.
LEAST_PAGES = 3

#: Elements inside each other that are told apart, as in browsers; deeper ones count as part of the last.
DEEPEST = 500

#: Elements that hold blocks; others only part blocks or mark words inside them.
CONTAINERS = frozenset("body main article section div header footer nav aside form table ul ol dl figure".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li tr td th dt dd pre blockquote figcaption caption hr html head title".split())

#: Elements that are never part of an article, and words of classes, ids and roles that hint at such elements. Where an
#: element holds most of a page's text, its words say nothing. A form counts so too, unless it is wrapped around an article.
FURNITURE = frozenset("nav header footer aside button select textarea iframe noscript template svg head title".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement banner sponsor sponsored promo cookie cookies consent notice notices popup modal menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar footer header masthead comment comments disqus share sharing social related "
    "newsletter subscribe signup search form".split())

#: Words that also name parts of articles. Inside one they hint at furniture only where links make up half of the text.
VAGUE_WORDS = frozenset("search related form menu header".split())

#: What the head of a page may hold; anything else begins the body.
HEAD = frozenset("head title noscript template script style".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Quotes count only after an equals sign, and what is never closed lasts to the end of the page, as in browsers. No part is
# ever read twice, however broken the page is.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
    |<[!?][^>]*+(?:>|\Z)|[^<]++|<""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
_ARTICLE = re.compile(r"/(article|main)(?=[./]|$)")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def elements(html: str | None) -> list[tuple[str, bool, str]]:
    """The containers and text blocks of a page in order: path (with the heading that a text is), whether furniture holds them, text.

    White space inside a block is one space; a container has an empty text.
    An element that is never closed ends with the container around it.
    """
    # name, path, what of it is shown (2: all, 1: titles, 0: nothing), numbers of the hinted elements around
    stack, out, words = [("", "", 2, ())], [], []
    held, linked, needs = [], [], []                         # of each hinted element: characters, those in links, what speaks against it
    block, link = "", False

    def close():
        if text := " ".join(unescape("".join(words)).split()):
            _, path, shown, hints = stack[-1]
            out.append((f"{path}/{block}" if block in HEADINGS else path, shown < 2 and not (shown and block == "h1"), hints, text))
            for k in hints:
                held[k] += len(text)
        words.clear()

    for token in _TOKEN.finditer(html or ""):
        name = (token[3] or "").lower()
        if not name:
            if token[1] or token[0].startswith(("<!", "<?")):
                continue
            if stack[-1][0] == "head" and not token[0].isspace():
                stack.pop()
            words.append(token[0])
            if link:
                for k in stack[-1][3]:
                    linked[k] += len(token[0])
        elif name == "br":
            words.append(" ")
        elif name == "a":
            link = not token[2]
        elif name in BLOCKS or name in FURNITURE:
            close()
            block = "" if token[2] else name
            if token[2]:
                place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if place:
                    del stack[place:]
                continue
            if stack[-1][0] == "head" and name not in HEAD:
                stack.pop()
            if name in ("h1", "article", "main"):
                for k in stack[-1][3]:                       # a form around an article
                    needs[k] = needs[k] or "text"
            if (name in CONTAINERS or name in FURNITURE) and not token[4].endswith("/") and len(stack) < DEEPEST:
                marks = sorted({w for m in _NAMES.finditer(token[4]) for w in re.split(r"[^a-z0-9]+", (m[2] or m[3] or m[4] or "").lower()) if w})
                _, path, shown, hints = stack[-1]
                inside = _ARTICLE.search(path)
                found = FURNITURE_WORDS.intersection(marks)
                if found or name == "form":
                    hints = (*hints, len(held))
                    held.append(0)
                    linked.append(0)
                    needs.append("" if name == "form" else "links" if inside and found <= VAGUE_WORDS else "text")
                if name in FURNITURE:
                    shown = min(shown, 1 if name == "header" and inside else 0)
                stack.append((name, f"{path}/{'.'.join([name, *marks])}", shown, hints))
                out.append((stack[-1][1], shown < 2, hints, ""))
    close()
    total = sum(len(text) for _, hidden, _, text in out if not hidden)
    gone = [not need or 2 * size <= total and (need == "text" or 2 * links >= size) for size, links, need in zip(held, linked, needs, strict=True)]
    return [(path, hidden or any(gone[k] for k in hints), text) for path, hidden, hints, text in out]


def template(pages: list[list[tuple[str, bool, str]]]) -> set[tuple[str, str]]:
    """Path and text of the blocks that the template repeats: those that occur as often on each page as some element.

    Copies of a page count once.
    """
    different = list(dict.fromkeys(tuple(blocks) for blocks in pages if blocks))
    vectors: dict[tuple[str, str], Counter] = defaultdict(Counter)
    for i, blocks in enumerate(different):
        for path, hidden, text in blocks:
            if not (hidden and text):
                vectors[path, text][i] += 1
    classes = defaultdict(list)
    for token, vector in vectors.items():
        if len(vector) >= max(LEAST_PAGES, LEAST_SUPPORT * len(different)):
            classes[frozenset(vector.items())].append(token)
    return {(path, text) for tokens in classes.values() if any(not t for _, t in tokens) for path, text in tokens if text}


def _heads(block: tuple[str, str], after: tuple[str, str] | None, repeated: set[tuple[str, str]]) -> bool:
    """Whether a block is a heading inside an article, over a text of its own."""
    return bool(after) and after not in repeated and block[0].rpartition("/")[2] in HEADINGS and bool(_ARTICLE.search(block[0]))


def main_texts(pages: list[str | None]) -> list[str]:
    """The article text of pages that share a host, a line for each block."""
    parsed = [elements(html) for html in pages]
    repeated = template(parsed)
    size = lambda held: sum(len(text) for blocks in held for _, text in blocks)
    shown = [[(path, text) for path, hidden, text in blocks if text and not hidden] for blocks in parsed]
    own = [[block for block, after in zip(blocks, [*blocks[1:], None]) if block not in repeated or _heads(block, after, repeated)]
           for blocks in shown]
    if 2 * size(own) < size(shown):                          # the pages are near copies: what they share is the article
        own = shown
    named = [[(path, text) for path, text in blocks if _ARTICLE.search(path)] for blocks in own]
    if 2 * size(named) < size(own):
        named = own
    # A page without such an element keeps all it shows.
    return ["\n".join(text for _, text in inside or rest) for inside, rest in zip(named, own, strict=True)]


def extract(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """page_id, url, text and n_chars of every page (page_id, url, html).

    Null pages are empty and give an empty text. Pages without a host form a
    group of their own. Repeated rows are extracted each. An empty table gives
    an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html").withColumn("host", host)
    crowded = (rows.groupBy("host").count().filter(F.col("count") > template_pages).orderBy(F.desc("count"), "host").limit(MOST_CROWDED)
               .select("host", F.ceil(F.col("count") / template_pages).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1)))
    dealt = rows.join(F.broadcast(crowded), "host", "left").withColumn("part", part)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def finish(held):
        texts = main_texts([h for _, _, h in held])
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
            ([p for p, _, _ in held], [u for _, u, _ in held], texts, [len(t) for t in texts]), schema, strict=True)], schema=schema)

    def run(batches):
        key, held = None, []
        for batch in batches:
            for host, part, *page in zip(*(batch.column(c) for c in ("host", "part", "page_id", "url", "html")), strict=True):
                if key != (here := (host.as_py(), part.as_py())) or len(held) >= 2 * template_pages:
                    if held:
                        yield finish(held)
                    key, held = here, []
                held.append([v.as_py() for v in page])
        if held:
            yield finish(held)

    ordered = dealt.repartition("host", "part").sortWithinPartitions("host", "part", "page_id")
    return ordered.select("host", "part", "page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(tables.read(spark, data_dir, "pages"))
