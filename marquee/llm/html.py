"""Main text of web pages: flat text blocks, each judged by its own and its neighbours' size and links.

A page is cut at its block tags into a flat list of texts. A decision tree,
trained on the small labelled table below, decides for each block whether it
belongs to the article; the kept blocks are joined in page order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.trees import Tree, cut_points, grow

# Tags that end a text block. All others, unknown ones included, are part of the running text.
BLOCK = {"address", "article", "aside", "blockquote", "body", "button", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl",
         "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr",
         "html", "iframe", "legend", "li", "main", "menu", "nav", "object", "ol", "optgroup", "option", "p", "pre", "search", "section",
         "select", "summary", "svg", "table", "tbody", "td", "textarea", "tfoot", "th", "thead", "tr", "ul"}
# Tags whose text is never shown as text.
UNSEEN = {"script", "style", "title", "template", "noscript"}
ARTICLE = {"article", "main"}
BESIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog", "iframe", "object", "svg"}
# Words in class, id or role names that tell parts beside the article ("site-footer", "readerComments").
BESIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
                "cookie", "cookies", "disclaimer", "footer", "login", "masthead", "menu", "nav", "navbar",
                "navigation", "newsletter", "notice", "popup", "promo", "related", "reply", "replies", "respond", "share", "sharing",
                "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Names that do so only as a whole: "post-header" and "long-form" name parts of articles.
BESIDE_NAMES = {"form", "header", "site-header"}
# A name that begins so tells about the layout around it ("no-sidebar"), not about the element.
LAYOUT = {"has", "hide", "is", "no", "not", "with", "without"}

# The labelled table: made-up pages whose blocks carry their label in the text, + for the article and - for the rest.
LABELLED_PAGES = [
    "<nav><ul><li><a>-home</a><li><a>-news</a></ul></nav><div class=ad>-buy two lamps and get a third one free this week</div>"
    "<article><h1>+A quiet harbour</h1><p>+The boats came back before noon and lay in the sun until the tide turned again.</p><p>+So.</p>"
    "<p>+Nobody spoke of the storm that had kept them out for three long days and nights.</p></article><footer>-all rights reserved by us</footer>",
    "<header><a>-start</a> <a>-about</a></header><main><p>+Short.</p><p>+<a>Linked words</a></p><h2>+Second part</h2><p>+<a>See the map</a> of the old town walls.</p>"
    "<ul><li>+bread</li><li>+salt</li></ul><aside><p>-You may also like these ten other stories about bread and how it is baked at home</p></aside>"
    "<p>+It ends here.</p></main><div class=comments><p>-I read this twice and still think that the old baker was right about the salt all along.</p></div>",
    "<div><a>-home</a></div><div><a>-sport</a> <a>-weather</a> <a>-money</a></div><div><h1>+Rain over the hills</h1>"
    "<p>+It rained for a week and the river rose above the second step of the mill before anybody thought of moving the sacks.</p>"
    "<p>+Then it stopped.</p><p>+The miller counted what was left, shook his head and walked down to the village to ask for help with the wheel.</p></div>"
    "<div><a>-imprint</a></div><div>-contact us</div>",
    "<div><a>-one</a></div><div><a>-two</a></div><div>-Menu</div><div><a>-three</a></div><p>+A long road leads from the station to the lake, and most who walk it "
    "stop at the inn half way to rest and drink.</p><p>+The inn is older than the road, or so the owner says to every guest who asks about the date above the door.</p>"
    "<div><a>-next story</a></div><div>-Copyright notice</div><div><a>-terms</a></div>",
    "<div class=notice>-We store small files on your device to count visits and to remember what you chose on this page before</div>"
    "<form><p>-Write your name and address here and we will send you a letter every week</p><label>-name</label></form>"
    "<article><p>+Ten words are enough to say what the garden needs.</p><div class=promo>-Garden tools at half price until Sunday in all of our shops</div>"
    "<p>+Water.</p></article><div id=sidebar><p>-Most read today: how to plant a tree in clay without breaking your spade or your back</p></div>",
    "<div class=banner><p>-Order before the end of the month and we will carry the new oven up to your kitchen, fit it, take the old one away and ask nothing for it</p></div>"
    "<div class=cookies>-We and our partners keep small files on your device so that the shop remembers your basket, counts your visits and shows you offers that fit what you read</div>"
    "<h1>+Bread for beginners</h1><p>+Start small.</p><h2>+Flour</h2><p>+Take what you have.</p><p>+Sift it twice.</p><h2>+Water</h2><p>+It should be warm.</p>"
    "<p>+Not hot.</p><h2>+Time</h2><p>+Wait an hour, or two if the room is cold.</p><p>+Then bake.</p>"
    "<div class=comments><h3>-What readers say</h3><p>-My grandmother never sifted anything in her life, and her loaves were the best in the valley, so I would not worry too much about that part</p>"
    "<p>-Same here.</p></div><div class=sidebar><h3>-Most read</h3><p>-Twelve soups for the first cold evenings of the year, with a list of what to buy and a plan for what to cook on which day</p></div>"
    "<form><p>-Leave your address and we will write to you every Friday with three new recipes, one of them for guests, and never pass it on to anybody else</p></form>"
    "<footer><p>-All texts and pictures belong to those who made them and may be printed for use at home, but not sold, changed or put on other pages without a letter from us</p></footer>",
    "<div><a>-home</a></div><div><a>-walks</a></div><h1>+Three short walks</h1><p>+All begin at the church.</p><h2>+The mill</h2><p>+Ten minutes.</p><p>+Mind the dog.</p>"
    "<h2>+The hill</h2><p>+Half an hour, with a view.</p><p>+Bring water.</p><p>+There is no shade.</p><div><a>-more walks</a></div><div><a>-imprint</a></div>",
    "<div><a>-home</a></div><div><a>-letters</a></div><p>+We left the house before dawn, and by the time the sun stood over the ridge we had crossed both rivers.</p><h2>+Noon</h2>"
    "<p>+Rest.</p><h2>+Evening</h2><p>+We came down to the lake.</p><div><a>-older letters</a></div><div>-Menu</div><div><a>-top</a></div>",
    "<div><a>-news</a></div><p>+The bridge is open again after a long winter of work on its piers.</p><p>+Drive slowly.</p><div><a>-more news</a></div>",
    "<div>-Loading</div>", "-|", "<div>-Error</div>",
    "<p>+The last ferry leaves at nine, and after that the island belongs to those who live there.</p>",
    "<h1>+Moving day</h1><p>+Label every box.</p><h2>+Kitchen</h2><p>+Glasses go on top.</p><p>+Finished</p>",
    "<h1>+Notes</h1><p>+The gate sticks.</p><p>+Oil it.</p>", "<h1>+Knots</h1><p>+Tie it twice.</p><p>+Pull</p>",
    "<div><a>-start</a></div><div><a>-tips</a></div><h1>+Paint</h1><p>+Stir</p><p>+Use a wide brush.</p><h2>+Dry</h2><p>+Wait</p><div><a>-more tips</a></div><div><a>-top</a></div>",
    "<h1>+Jam</h1><p>+Boil it.</p><p>+Close the lid.</p><div><a>-home</a></div><div>-Search</div><div><a>-all our shops</a></div>",
    "<h1>+Soap</h1><p>+Let it set.</p><p>+Cut</p><div><a>-home</a></div><div>-Follow us</div><div><a>-letters by post</a></div>",
    "<article><p>+The tower leans a little more each year.</p><aside><a>-Ten more towers</a></aside><p>+Nobody minds.</p><div class=related><a>-Bridges</a></div>"
    "<div class=share><a>-Send this to a friend</a></div><p>+<a>The plans</a></p></article>",
]

FEATURES = ["in_article", "beside", "heading", "words", "link_share", "words_before", "link_share_before", "words_after",
            "link_share_after"]


def names_beside(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The class, id and role names of a tag that tell a part beside the article."""
    found = set()
    for name in (n for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()):
        words = [w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if name.lower() in BESIDE_NAMES or words[:1] and words[0] not in LAYOUT and BESIDE_WORDS.intersection(words):
            found.add(name.lower())
    return found


class Blocks(HTMLParser):
    """Collects (text, features of the block alone, enclosing marks) for each non-empty block of a page.

    Inline tags don't end a block. End tags close the nearest open tag of
    their name; unclosed tags end with what holds them. A mark is an element
    that its tag or names put beside the article; ``parts`` are the article
    and main elements, each with the marks around it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, list[float], tuple[int, ...], tuple[int, ...]]] = []
        # For each open element its tag, the marks and the parts around its text.
        self.open: list[tuple[str, tuple[int, ...], tuple[int, ...]]] = [("", (), ())]
        self.parts: list[tuple[int, ...]] = []
        self.marks = self.linked = 0
        self.titled: set[int] = set()
        self.text: list[str] = []
        self.link = self.unseen = self.heading = self.named = False

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            _, marks, parts = self.open[-1]
            self.blocks.append((" ".join(words), [bool(parts), self.named, self.heading, len(words), min(1.0, self.linked / len(words))], marks, parts))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            self.unseen = True
            return
        if tag == "a":
            self.link = True
        if tag not in BLOCK:
            if tag == "br":
                self.text.append("\n")
            return
        self.end_block()
        self.link = self.named = False
        self.heading = bool(re.fullmatch("h[1-6]", tag))
        if tag == "hr":
            return
        _, marks, parts = self.open[-1]
        names = names_beside(attrs)
        if tag == "h1":
            self.titled.update(marks)
        if parts or self.heading:
            names -= {"header"}  # it names the head of the article, or its title
        if tag == "p" or self.heading:
            # Paragraphs and headings hold no other blocks, so their names count for their own text.
            self.named = bool(names)
            return
        if tag in ARTICLE:
            self.parts.append(marks)
            parts = (*parts, len(self.parts) - 1)
        elif tag in BESIDE or names and tag not in ("html", "body") or tag == "header" and not parts:
            marks = (*marks, self.marks)
            self.marks += 1
        self.open.append((tag, marks, parts))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag != "hr":
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN:
            self.unseen = False
        elif tag == "a":
            self.link = False
        elif tag in BLOCK:
            self.end_block()
            self.heading = self.named = False
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            if self.link:
                self.linked += len(data.split())

    def wrappers(self) -> set[int]:
        """Marks that don't count, because they lie around the text itself.

        These are the ones around the longest article or main element, or, on
        a page without any, around its title and over half of its words.
        """
        inside, of_part = [0.0] * self.marks, [0.0] * len(self.parts)
        for _, features, marks, parts in self.blocks:
            for mark in marks:
                inside[mark] += features[3]
            for part in parts:
                of_part[part] += features[3]
        if self.parts:
            return set(self.parts[of_part.index(max(of_part))])
        half = sum(features[3] for _, features, *_ in self.blocks) / 2
        return {mark for mark in self.titled if inside[mark] > half}


def page_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """The texts of a page's blocks and one row of features for each, neighbours included."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    wrappers = parser.wrappers()
    for _, features, marks, _ in parser.blocks:
        features[1] = features[1] or not wrappers.issuperset(marks)
    own = np.array([f for _, f, *_ in parser.blocks], dtype=float).reshape(-1, 5)
    around = np.vstack([np.zeros((1, 2)), own[:, 3:], np.zeros((1, 2))])
    return [t for t, *_ in parser.blocks], np.hstack([own, around[:-2], around[2:]])


def train_tree(pages: list[str]) -> Tree:
    """Fit the tree on pages whose block texts begin with + or -."""
    texts, rows = zip(*(page_blocks(p) for p in pages), strict=True)
    labels = np.array([t[0] == "+" for page in texts for t in page], dtype=float)
    features = np.vstack(rows)
    cuts = cut_points(features, 32)
    binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, features.T, strict=True)])
    return grow(binned, cuts, 0.5 - labels, np.ones(len(labels)), depth=6, smallest=1, penalty=0.01)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to each page in place of the markup.

    A null page counts as empty; a page without an article gives an empty
    text. Other columns pass through, except an earlier ``text``, which is
    replaced. Pages are handled one by one, so equal pages give equal texts;
    very long ones are read whole.
    """
    tree = train_tree(LABELLED_PAGES)
    others = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column(batch.num_columns - 1).to_pylist():
                blocks, rows = page_blocks(html or "")
                texts.append("\n".join(b for b, score in zip(blocks, tree.predict(rows), strict=True) if score > 0))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*others, "text"])

    schema = pages.select(*others, pages["html"].alias("text")).schema
    return pages.select(*others, "html").mapInArrow(extract, schema)
