"""Generate training examples for the block classifier without manual labelling.

Pages with semantic markup are labelled from that markup. To cover pages without it, synthetic
layouts are filled with words from the corpus, with regions marked by tag, by class name or not at
all. The boilerplate phrases below were written for these synthetic pages.
"""

import html
import random
from collections.abc import Sequence
from typing import NamedTuple

from wattledger.llm.html_blocks import Block, parse_blocks

CONTENT, BOILERPLATE, UNKNOWN = 1, 0, -1


class Example(NamedTuple):
    """A page's blocks, each labelled `CONTENT`, `BOILERPLATE` or `UNKNOWN`."""

    blocks: list[Block]
    labels: list[int]


class _RegionTemplate(NamedTuple):
    tags: str
    names: str
    phrases: str = ""


# Tags, common class name words and boilerplate phrases for each region type.
_ARTICLE = _RegionTemplate("article main", "article content main post entry story text")
_MENU = _RegionTemplate(
    "nav menu",
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager",
    "Home|About|Contact|Next",
)
_HEADER = _RegionTemplate(
    "header", "header masthead topbar logo branding", "Skip to content|Log in"
)
_FOOTER = _RegionTemplate(
    "footer",
    "footer foot copyright legal colophon contentinfo",
    "© All rights reserved.|Privacy policy",
)
_SIDEBAR = _RegionTemplate(
    "aside",
    "sidebar side aside widget rail complementary related recommended popular trending "
    "share social tags",
    "Related articles|Most read|Share this|Follow us",
)
_NOTICE = _RegionTemplate(
    "dialog",
    "notice cookie cookies consent gdpr alert popup modal overlay dialog disclaimer paywall hidden",
    "We use cookies to improve this site.|Accept cookies|Please enable JavaScript",
)
_ADVERT = _RegionTemplate(
    "",
    "ad ads advert advertisement adsbygoogle banner promo sponsor sponsored",
    "Advertisement|Sponsored|Buy now",
)
_FORM = _RegionTemplate(
    "form",
    "form search newsletter subscribe signup login",
    "Subscribe to our newsletter|Search|Sign up",
)
_COMMENTS = _RegionTemplate(
    "",
    "comment comments commentlist reply replies respond responses discussion disqus",
    "Comments|Leave a reply|Reply|says:",
)

_BOILERPLATE_REGIONS = (
    _MENU,
    _HEADER,
    _FOOTER,
    _SIDEBAR,
    _NOTICE,
    _ADVERT,
    _FORM,
    _COMMENTS,
)
_NEUTRAL_NAMES = "container wrapper inner row col box page site section block item body title".split()
# Prefix that marks article text in a synthetic page. It is stripped after parsing.
_CONTENT_SENTINEL = "\N{OBJECT REPLACEMENT CHARACTER}"


def _get_path_features(*regions: _RegionTemplate) -> set[str]:
    tags = {tag for region in regions for tag in region.tags.split()}
    return tags | {f".{name}" for region in regions for name in region.names.split()}


_BOILERPLATE_FEATURES = _get_path_features(*_BOILERPLATE_REGIONS) | {
    "button",
    "select",
    "label",
    "textarea",
}


def label_by_markup(blocks: list[Block]) -> Example:
    """Label blocks from their tags and class names, leaving ambiguous blocks as `UNKNOWN`."""

    def infer_label(path: frozenset[str]) -> int:
        boilerplate_matches = path & _BOILERPLATE_FEATURES
        if (
            "article" in path
            and boilerplate_matches
            and boilerplate_matches <= {"header", ".header"}
        ):
            return CONTENT if ">h1" in path else UNKNOWN
        if boilerplate_matches:
            return BOILERPLATE
        return CONTENT if path & {"article", "main"} else UNKNOWN

    return Example(blocks, [infer_label(block.path) for block in blocks])


class _SyntheticPageBuilder:
    """Builds a single synthetic HTML page."""

    def __init__(self, words: Sequence[str], rng: random.Random) -> None:
        self._words, self._chance = words, rng
        self._style = rng.choice(["tags", "tags", "names", "names", "bare"])
        self._is_table = self._maybe(0.3)

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _some(self, make_fragment, min_count: int, max_count: int) -> str:
        return "".join(
            make_fragment() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _text(
        self, min_words: int, max_words: int, region: _RegionTemplate = _ARTICLE
    ) -> str:
        count = round(min_words * (max_words / min_words) ** self._chance.random())
        start = self._chance.randrange(len(self._words))
        words = [self._words[(start + i) % len(self._words)] for i in range(count)]
        if region.phrases and self._maybe(0.4):
            words[:4] = [self._chance.choice(region.phrases.split("|"))]
        return html.escape(" ".join(words))

    def _element(self, tags: str, inner: str, class_name: str = "") -> str:
        tag = self._chance.choice(tags.split())
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def _boxed(self, inner: str) -> str:
        while self._maybe(0.25):
            class_names = _ARTICLE.names.split() if self._maybe(0.3) else _NEUTRAL_NAMES
            class_name = (
                "" if self._style == "bare" else self._chance.choice(class_names)
            )
            inner = self._element("div div section", inner, class_name)
        return inner

    def _region(
        self, region: _RegionTemplate, inner: str, always_marked: bool = False
    ) -> str:
        style = (
            self._chance.choice(["tags", "names"]) if self._maybe(0.15) else self._style
        )
        if style == "bare" and not always_marked:
            if self._is_table:
                return f"<tr><td>{inner}</td></tr>"
            return self._element("div div div section", self._boxed(inner))
        if style == "tags" and region.tags:
            return self._element(region.tags, self._boxed(inner))
        class_name = self._chance.choice(region.names.split())
        return self._element("div div section", self._boxed(inner), class_name)

    def _links(self, region: _RegionTemplate, max_words: int) -> str:
        template = self._chance.choice(
            ["<li>{}</li>", "<li>{}</li>", "<p>{}</p>", "<div>{}</div>", "{} | "]
        )
        links = self._some(
            lambda: template.format(f"<a>{self._text(1, max_words, region)}</a>"), 1, 6
        )
        return f"<ul>{links}</ul>" if "li" in template else links

    def _prose(self, region: _RegionTemplate, max_words: int) -> str:
        text = self._text(3, max_words, region)
        return text if self._maybe(0.3) else self._element("p p div span small", text)

    def _heading(self, region: _RegionTemplate) -> str:
        return (
            self._element("h2 h3 h4", self._text(1, 4, region))
            if self._maybe(0.5)
            else ""
        )

    def _comment(self) -> str:
        author = self._element("div p b span cite h4", self._text(1, 5, _COMMENTS))
        text = self._some(lambda: self._element("p p div", self._text(4, 120)), 1, 2)
        has_author = self._style == "bare" or self._maybe(0.5)
        inner = author * has_author + text + "<a>Reply</a>" * self._maybe(0.4)
        return self._element(
            "div li" if self._style == "bare" else "div li article", inner
        )

    def _furniture(self, region: _RegionTemplate, always_marked: bool = False) -> str:
        # Keep unmarked boilerplate short so it is recognisable without markup. Marked boilerplate
        # can be as long as article text.
        max_words = 150 if always_marked or self._style != "bare" else 30
        if self._style != "bare" and self._maybe(0.2 if always_marked else 0.05):
            class_name = self._chance.choice(region.names.split())
            return self._element(
                "p p div", self._text(2, max_words, region), class_name
            )
        if region is _MENU:
            inner = self._links(region, 3)
        elif region is _HEADER:
            inner = self._element("h1 div p a", self._text(1, 8, region))
            inner += self._some(lambda: self._furniture(_MENU), 0, 1)
        elif region is _FORM:
            inner = self._heading(region) + self._some(
                lambda: self._prose(region, 30), 0, 1
            )
            controls = "label button option textarea"
            inner += self._some(
                lambda: self._element(controls, self._text(1, 5, region)), 1, 3
            )
        elif region is _COMMENTS:
            inner = self._heading(region) + self._some(self._comment, 1, 4)
        else:
            parts = [
                self._links(region, 10),
                self._prose(region, max_words),
                self._prose(region, max_words),
            ]
            inner = self._heading(region) * (region is _SIDEBAR)
            inner += "".join(self._chance.sample(parts, self._chance.randint(1, 2)))
        return self._region(region, inner, always_marked)

    def _content(self, tags: str, min_words: int, max_words: int) -> str:
        text = _CONTENT_SENTINEL + self._text(min_words, max_words)
        if self._maybe(0.2):
            text += f" <a>{self._text(1, 3)}</a> {self._text(3, 12)}"
        if self._maybe(0.1):
            text = self._element("b i em strong span code font", text)
        return self._element(tags, text)

    def _passage(self, paragraph_tag: str) -> str:
        def make_row() -> str:
            return self._element(
                "tr", self._some(lambda: self._content("td td th", 1, 6), 2, 3)
            )

        random_value = self._chance.random()
        if random_value < 0.08:
            return self._content("h2 h3 h4", 1, 10)
        if random_value < 0.13:
            return self._element(
                "ul ol", self._some(lambda: self._content("li", 1, 40), 2, 5)
            )
        if random_value < 0.15:
            return self._element("table", self._some(make_row, 1, 3))
        if random_value < 0.21:
            return self._element(
                "blockquote figure div dl", self._content("p pre figcaption dd", 2, 60)
            )
        if random_value < 0.31:
            embedded_region = self._chance.choice(
                [_ADVERT, _ADVERT, _SIDEBAR, _SIDEBAR, _FORM, _NOTICE, _MENU]
            )
            return self._furniture(embedded_region, always_marked=True)
        return self._content(
            paragraph_tag, *((1, 20) if self._maybe(0.25) else (20, 250))
        )

    def _article(self) -> str:
        title = self._content("h1 h1 h1 h2", 1, 14) * self._maybe(0.85)
        paragraph_tag = self._chance.choice(["p", "p", "p", "div"])
        passages = self._some(lambda: self._passage(paragraph_tag), 0, 9)
        body = self._boxed(self._content(paragraph_tag, 3, 250) + passages)
        for region in (_FOOTER, _COMMENTS):
            body += (
                self._furniture(region, always_marked=True) if self._maybe(0.12) else ""
            )
        if self._style == "tags" and self._maybe(0.3):
            heading = self._element(
                "header", title, self._chance.choice(["", "entry-header"])
            )
            return self._element("article", heading + body)
        return self._region(_ARTICLE, title + body)

    def _around(self, *region_probs: tuple[_RegionTemplate, float]) -> str:
        regions = [
            region for region, probability in region_probs if self._maybe(probability)
        ]
        return "".join(map(self._furniture, self._chance.sample(regions, len(regions))))

    def page(self) -> str:
        if self._maybe(0.08):
            plain_text = _CONTENT_SENTINEL + self._text(1, 200)
            body = (
                self._some(lambda: self._content("p p div h1 article", 1, 100), 0, 3)
                or plain_text
            )
        else:
            middle = self._article() * self._maybe(0.95)
            middle += self._around(
                (_COMMENTS, 0.5), (_SIDEBAR, 0.5), (_ADVERT, 0.3), (_FORM, 0.25)
            )
            middle = (
                self._around((_ADVERT, 0.3), (_SIDEBAR, 0.25), (_MENU, 0.2)) + middle
            )
            if self._style == "tags" and self._maybe(0.3):
                middle = self._element("main", middle)
            if self._style != "bare" and self._maybe(0.05):
                middle = self._element("div", middle, "content sidebar wrap")
            top = self._around((_NOTICE, 0.35), (_HEADER, 0.6), (_MENU, 0.7))
            bottom = self._around((_FOOTER, 0.85), (_NOTICE, 0.2))
            body = self._boxed(top + self._boxed(middle) + bottom)
            if self._style == "bare" and self._is_table:
                body = self._element("table", top + middle + bottom)
            elif self._maybe(0.06):
                # Some frameworks wrap the entire page in a single form.
                body = self._element("form", body, "form" * self._maybe(0.5))
        return f"<html><body>{body}</body></html>" if self._maybe(0.8) else body


def make_synthetic_example(words: Sequence[str], rng: random.Random) -> Example:
    """Generate a fully labelled page with a random layout and text spans sampled from `words`."""
    blocks = parse_blocks(_SyntheticPageBuilder(words, rng).page())
    return Example(
        [
            block._replace(text=block.text.replace(_CONTENT_SENTINEL, ""))
            for block in blocks
        ],
        [
            CONTENT if _CONTENT_SENTINEL in block.text else BOILERPLATE
            for block in blocks
        ],
    )
