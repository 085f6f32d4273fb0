"""Synthetic HTML pages with known article text. Layout and class/id names vary by seed."""

from random import Random

# Maps each page section to its semantic tag and common class/id names.
PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead page-head topbar"),
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs site-navigation mega-menu"),
    "article": ("article", "post entry-content story content article-body main"),
    "sidebar": ("aside", "sidebar right-rail widget-area side-column seitenleiste"),
    "footer": ("footer", "footer site-footer legal copyright fusszeile"),
    "notice": (
        "dialog",
        "cookie-banner consent cookieNotice gdpr-popup cookie-law-info",
    ),
    "advert": (
        "aside",
        "ad ad-slot dfp-ad promo sponsored banner werbung publicite publicidad",
    ),
    "sharing": ("aside", "share social-share share-this sharing-tools"),
    "related": ("aside", "related related-posts recommended more-related"),
    "comments": (
        "section",
        "comments comment-list disqus_thread replies kommentare comentarios",
    ),
    "form": ("form", "newsletter signup-box subscribe search login-form"),
}
# These sections may be rendered as plain divs, even on sites that label their article element.
OUTER_SECTIONS = {"header", "sidebar", "footer", "notice"}
SUBJECTS = (
    """method history results discussion side-effects related-work binary-search cookies
    legal-status social-life market-share advertising menu-design rail-travel""".split()
)
WRAPPERS = [
    "form",
    'div class="content-sidebar-wrap"',
    'div class="has-sidebar"',
    "div id=page",
]
NOTICES = [
    "We use cookies.",
    "&copy; All rights reserved",
    "Subscribe to our newsletter!",
]


def made_up_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and its expected article text."""
    generator = _SiteGenerator(Random(seed))
    return generator.page(), " ".join(generator.wanted)


class _SiteGenerator:
    def __init__(self, rng: Random):
        self.random, self.wanted = rng, []
        self.style = rng.choice(["tags", "tags", "names", "names", "opaque", "bare"])
        self.paragraph_tag = rng.choice(["p"] * 7 + ["div"])

    def page(self) -> str:
        top = self.some(0.4, self.notice) + self.some(0.8, self.header)
        top += self.some(0.3, self.advert)
        middle = (
            self.some(0.2, self.sidebar)
            + self.main_column()
            + self.some(0.5, self.sidebar)
        )
        if self.chance(0.4):
            middle = _wrap_in_tag(self.random.choice(WRAPPERS), middle)
        return f"<html><body>{top}{middle}{self.some(0.9, self.footer)}</body></html>"

    def main_column(self) -> str:
        if self.chance(0.15):
            return _wrap_in_tag("h1", self.kept(self.words(1, 9))) + self.article(
                opening=""
            )
        return self.article(self.opening())

    def article(self, opening: str) -> str:
        body = opening + self.flow()
        body += "".join(self.section() for _ in range(self.random.randrange(3)))
        boilerplate = self.some(0.4, self.related) + self.some(0.5, self.comments)
        if self.style in ("opaque", "bare") and self.chance(0.6):
            body = self.some(0.5, self.links) + body + self.some(0.7, self.links)
        elif self.style in ("tags", "names") and self.chance(0.4):
            return _wrap_in_tag("main", body + boilerplate)
        if self.style in ("tags", "names") and self.chance(0.3):
            return self.part("article", body + boilerplate)
        return (
            _wrap_in_tag(
                self.random.choice(["div", "section"]), self.part("article", body)
            )
            + boilerplate
        )

    def opening(self) -> str:
        title = _wrap_in_tag(
            self.random.choice(["h1", "h1", "h2"]), self.kept(self.words(1, 9))
        )
        if self.chance(0.6):
            return title
        byline = _wrap_in_tag(self.random.choice(["p", "div"]), self.words(2, 6))
        lead = self.some(
            0.5, lambda: _wrap_in_tag("p", self.kept(self.sentences(8, 40)))
        )
        return _wrap_in_tag("header", title + byline + lead)

    def section(self) -> str:
        anchor = f'id="{self.random.choice(SUBJECTS)}"'
        title = self.kept(self.words(1, 5))
        if self.chance(0.4):
            return _wrap_in_tag(f"h2 {anchor}", title) + self.flow()
        tag = (
            f"section {anchor}"
            if "-" not in anchor or self.chance(0.7)
            else f"div {anchor}"
        )
        return _wrap_in_tag(tag, _wrap_in_tag("h2", title) + self.flow())

    def flow(self) -> str:
        builders = [self.paragraph] * 5 + [self.short_line] * 2
        builders += [self.link_line, self.list_or_table, self.quotation, self.note]
        if self.style in ("tags", "names"):
            builders += [self.advert, self.sharing, self.form]
        sampled = self.random.choices(builders, k=self.random.randrange(6))
        return "".join(
            builder() for builder in (self.paragraph, *sampled, self.paragraph)
        )

    def paragraph(self) -> str:
        before = self.words(3, 40)
        phrase = self.words(1, 3)
        after = self.sentences(3, 40)
        self.kept(f"{before} {phrase} {after}")
        inline = self.random.choice(
            ["b", "a href=x", 'span class="legal-term"', "em class=notice"]
        )
        return _wrap_in_tag(
            self.paragraph_tag, f"{before} {_wrap_in_tag(inline, phrase)} {after}"
        )

    def short_line(self) -> str:
        return _wrap_in_tag(self.paragraph_tag, self.kept(self.words(1, 4)))

    def link_line(self) -> str:
        return _wrap_in_tag(
            self.paragraph_tag, _wrap_in_tag("a href=x", self.kept(self.words(2, 6)))
        )

    def list_or_table(self) -> str:
        container_tag, item_tag = self.random.choice(
            [("ul", "li"), ("ol", "li"), ("table", "td")]
        )
        items = (_wrap_in_tag(item_tag, self.kept(self.words(1, 9))) for _ in range(3))
        return _wrap_in_tag(container_tag, "".join(items))

    def quotation(self) -> str:
        return _wrap_in_tag(
            self.random.choice(["blockquote", "pre"]), self.kept(self.sentences(3, 30))
        )

    def note(self) -> str:
        css_class = self.random.choice(
            ["note", "callout", "k7", "side-note", "legal-text-excerpt"]
        )
        return _wrap_in_tag(
            f"div class={css_class}",
            _wrap_in_tag("p", self.kept(self.sentences(5, 40))),
        )

    def header(self) -> str:
        site_name = _wrap_in_tag(
            self.random.choice(["h1", "div", "p"]), self.words(1, 3)
        )
        if self.style in ("opaque", "bare"):
            site_name = _wrap_in_tag("a href=/", site_name)
        return self.part("header", site_name + self.part("menu", self.links()))

    def sidebar(self) -> str:
        blurb = self.some(0.6, lambda: _wrap_in_tag("p", self.sentences(8, 40)))
        return self.part(
            "sidebar", _wrap_in_tag("h3", self.words(1, 3)) + blurb + self.links()
        )

    def footer(self) -> str:
        notice = self.some(0.5, lambda: self.random.choice(NOTICES))
        line = _wrap_in_tag(
            self.random.choice(["p", "div"]), f"{notice} {self.sentences(2, 40)}"
        )
        return self.part("footer", self.some(0.5, self.links) + line)

    def notice(self) -> str:
        return self.part(
            "notice", _wrap_in_tag("p", f"{NOTICES[0]} {self.sentences(3, 30)}")
        )

    def advert(self) -> str:
        text = self.sentences(3, 45)
        if self.style == "names" and self.chance(0.2):
            return _wrap_in_tag("span class=ad", text)
        return self.part(
            "advert", _wrap_in_tag(self.random.choice(["p", "span", "a href=x"]), text)
        )

    def sharing(self) -> str:
        return self.part("sharing", self.links())

    def form(self) -> str:
        label = _wrap_in_tag(self.random.choice(["p", "label"]), self.sentences(2, 40))
        return self.part("form", f"{label}<input><button>Go</button>")

    def related(self) -> str:
        teaser = self.some(0.4, lambda: _wrap_in_tag("p", self.sentences(8, 25)))
        return self.part("related", self.links() + teaser)

    def comments(self) -> str:
        heading = self.some(
            0.5, lambda: self.random.choice(["<h3>Comments", "<h2>3 Kommentare"])
        )
        heading += f"</{heading[1:3]}>" if heading else ""
        items = (
            _wrap_in_tag(
                "div",
                _wrap_in_tag("b", self.words(1, 2))
                + _wrap_in_tag("p", self.sentences(4, 40)),
            )
            for _ in range(self.random.randrange(1, 4))
        )
        return self.part("comments", heading + "".join(items))

    def links(self) -> str:
        items = (
            _wrap_in_tag("a href=x", self.words(1, 5))
            for _ in range(self.random.randrange(3, 8))
        )
        tag = self.random.choice(["li", "li", "p", "span"])
        lines = "".join(_wrap_in_tag(tag, f"{item} ") for item in items)
        return _wrap_in_tag("ul", lines) if tag == "li" else lines

    def part(self, section_type: str, content: str) -> str:
        tag, names = PAGE_SECTIONS[section_type]
        attr = self.random.choice(["class", "class", "id"])
        name = self.random.choice(names.split())
        opening_tags = {
            "tags": f'section class="{names.split()[0]}"' if tag == "section" else tag,
            "names": f'div {attr}="{name}"',
            "opaque": f'div class="x{self.random.randrange(999)}"',
            "bare": "div",
        }
        is_plain_div = section_type in OUTER_SECTIONS and self.chance(0.3)
        return _wrap_in_tag(
            "div" if is_plain_div else opening_tags[self.style], content
        )

    def kept(self, text: str) -> str:
        self.wanted.append(text)
        return text

    def words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        return " ".join(f"w{self.random.randrange(1 << 20):x}" for _ in range(count))

    def sentences(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + self.some(0.85, lambda: ".")

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, probability: float, builder) -> str:
        return builder() if self.chance(probability) else ""


def _wrap_in_tag(opening: str, content: str) -> str:
    return f"<{opening}>{content}</{opening.split()[0]}>"
