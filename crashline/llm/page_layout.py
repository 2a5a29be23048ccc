"""Parse an HTML page into text blocks and a tree of containers with generalised paths like `/div.post-*/article`."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# HTML tags grouped by their effect on text flow.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q ruby s samp
    small span strike strong sub sup time tt u var""".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p", "pre"}
_TEXT_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol ul".split()
)
_CELL_TAGS = {"td", "th"}
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": {"tr", *_CELL_TAGS},
}

# Keywords in a tag, class, id or role that indicate boilerplate or article content.
_BOILERPLATE_PATTERN = re.compile(
    r"""advert|banner|breadcrumb|comment(?!ary)|cookie|footer|menu|navig|newsletter|sidebar|sponsor|subscri
    | \b(?:ads?|adbox|adslot|alert|announcement|aside|complementary|consent|contentinfo|copyright|dialog|disclaimer
    |discussion|foot|form|gdpr|login|masthead|modal|nav|navbar|notices?|pagination|popup|promos?|recommended|related
    |replies|reply|responses|share|sharing|side|signup|social|toolbar|topbar|trending|widget)\b""",
    re.VERBOSE,
)
_ARTICLE_PATTERN = re.compile(r"\b(?:article|content|entry|main|post|story)\b")
_ARTICLE_HEADER_PATTERN = re.compile(r"\b(?:article|entry|post|story) header\b")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
# Classes with these prefixes describe a page's state or topic, not the element's purpose.
_IGNORED_LABEL_PREFIXES = ("has-", "is-", "no-", "with-", "category-", "tag-")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_SCORE_PROPAGATION_FACTOR = 0.7
_ARTICLE_WEIGHT = 1.3
_HEADLINE_WEIGHT = 2
_HEADED_ARTICLE_WEIGHT = 10
_BOILERPLATE_WEIGHT = 0.001
_MENU_LINK_DENSITY = 0.75
_BYLINE_CHARS = 40


@dataclass(eq=False, slots=True)
class Container:
    """A block-level element that begins at text block index `start`.

    `step` is its path segment (tag and classes, numbers wildcarded); `place` is its position among matching siblings.
    """

    tag: str = ""
    step: str = ""
    place: int = 1
    parent: "Container | None" = None
    start: int = 0
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    children: dict[str, list["Container"]] = field(default_factory=dict)
    # These statistics include descendants, except for boilerplate (`is_furniture`).
    chars: int = 0
    linked_chars: int = 0
    links: int = 0
    mass: float = 0
    has_headline: bool = False
    score: float = 0

    def paths(self) -> list[str]:
        """Return the generalised path and a positional variant, which distinguishes containers without classes."""
        lineage, container = [], self
        while container.parent:
            lineage.append(container)
            container = container.parent
        return [
            "".join(
                template.format(node.step, node.place) for node in reversed(lineage)
            )
            for template in ("/{}", "/{} {}")
        ]

    def instalments(self) -> list["Container"]:
        """Return all matching siblings if their class marks a multi-part article body, otherwise just this container."""
        if not self.is_article or self.tag == "article":
            return [self]
        siblings = [
            other
            for other in self.parent.children[self.step]
            if other is self or not other.is_furniture
        ]
        return [self] if any(other.has_headline for other in siblings) else siblings


class PageLayout(HTMLParser):
    """Parses and scores a page in linear time, even if the HTML is deeply nested or malformed."""

    def __init__(self, html: bytes):
        super().__init__()
        self._containers = [Container()]
        self._blocks: list[tuple[Container, str]] = []
        self._open: list[tuple[str, Container, bool]] = [
            ("", self._containers[0], False)
        ]
        self._open_tags, self._pending = Counter(), []
        self._furnished: set[Container] = set()
        self.feed(html.decode("utf-8-sig", errors="replace"))
        self.close()
        self._end_block()
        self._score()

    def best_container(self) -> Container | None:
        """Return the top-scoring container or, unless it is marked as an article, its outermost same-text wrapper."""
        best = max(reversed(self._containers), key=lambda container: container.score)
        while (
            not best.is_article
            and best.parent
            and best.parent.parent
            and best.parent.chars == best.chars
        ):
            best = best.parent
        return best if best.score else None

    def candidates(self) -> list[Container]:
        """Return the containers that could hold the article, in document order."""
        return [container for container in self._containers if container.score]

    def path_digests(self) -> dict[Container, tuple[bytes, bytes]]:
        """Return hashes of each container's two `paths`. Unlike the paths, these do not grow with depth."""
        digests = {self._containers[0]: (b"general", b"placed")}
        for container in self._containers[1:]:
            (generalised, positional), segment = (
                digests[container.parent],
                container.step.encode(),
            )
            digests[container] = (
                xxhash.xxh3_128_digest(b"%b/%b" % (generalised, segment)),
                xxhash.xxh3_128_digest(
                    b"%b/%b %d" % (positional, segment, container.place)
                ),
            )
        return digests

    def text_of(self, root: Container | None) -> str:
        """Extract a container's article text in document order, including its headline and excluding boilerplate."""
        included = set(root.instalments() if root else ())
        for container in self._containers[1:]:
            if container.parent in included and not container.is_furniture:
                included.add(container)
        indices = [
            index
            for index, (container, _) in enumerate(self._blocks)
            if container in included
        ]
        if indices and self._follows_its_headline(indices[0]):
            indices.insert(0, indices[0] - 1)
        return "\n".join(self._blocks[index][1] for index in indices)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _IGNORED_TAGS
            and not self._open_tags["svg"]
        )
        if is_block:
            self._end_block()
            while (
                innermost := self._open[-1][1].tag
            ) == "p" or innermost in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.handle_endtag(innermost)
        _, container, is_parent_hidden = self._open[-1]
        labels, is_hidden = (
            _describe_element(tag, dict(attrs)) if attrs else ([], False)
        )
        container.links += tag == "a"
        if is_block:
            container = self._add_container(container, tag, labels)
        elif labels and not self._open_tags["pre"] and not self._open_tags["code"]:
            is_hidden |= bool(_BOILERPLATE_PATTERN.search(_words(labels)))
        self._open.append(
            (tag, container, is_parent_hidden or is_hidden or tag in _IGNORED_TAGS)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            if self._open[-1][1] is not self._open[-2][1]:
                self._end_block()
            self._open_tags[self._open.pop()[0]] -= 1

    def handle_data(self, data: str) -> None:
        _, container, is_hidden = self._open[-1]
        if not is_hidden:
            self._pending.append(data)
            container.linked_chars += len(data.strip()) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._blocks.append((self._open[-1][1], text))
                self._open[-1][1].chars += len(text)
            self._pending = []

    def _add_container(
        self, parent: Container, tag: str, labels: list[str]
    ) -> Container:
        segment = ".".join(
            [tag, *sorted({re.sub(r"[\d/]+", "*", label) for label in labels})]
        )
        words = f"{tag} {_words(labels)}" if labels else tag
        siblings = parent.children.setdefault(segment, [])
        container = Container(
            tag, segment, len(siblings) + 1, parent, len(self._blocks)
        )
        container.in_article = parent.in_article or tag == "article"
        if labels or tag not in _TEXT_BLOCK_TAGS:
            container.is_article = bool(_ARTICLE_PATTERN.search(words))
            # An article's header contains its headline, so it is not boilerplate.
            is_article_header = (
                parent.in_article
                or parent.is_article
                or _ARTICLE_HEADER_PATTERN.search(words)
            )
            is_page_header = "header" in words and not is_article_header
            # By HTML convention, a comment on an article is a nested <article>.
            follows_article_text = parent.in_article and any(
                last.in_article for last, _ in self._blocks[-1:]
            )
            is_comment = tag == "article" and follows_article_text
            container.is_furniture = (
                is_page_header or is_comment or bool(_BOILERPLATE_PATTERN.search(words))
            )
        siblings.append(container)
        self._containers.append(container)
        return container

    def _follows_its_headline(self, index: int) -> bool:
        """Check whether a non-heading block directly follows a heading that is neither a link nor boilerplate."""
        if index == 0 or self._blocks[index][0].tag in _HEADING_TAGS:
            return False
        previous = self._blocks[index - 1][0]
        return (
            previous.tag in _HEADING_TAGS
            and not previous.linked_chars
            and previous not in self._furnished
        )

    def _mark_comment_sections(self) -> None:
        for index, (heading, text) in enumerate(self._blocks):
            if (
                heading.tag in _HEADING_TAGS
                and heading.tag != "h1"
                and heading.parent.start == index
            ):
                heading.parent.is_furniture |= bool(
                    _COMMENTS_HEADING_PATTERN.fullmatch(text)
                )

    def _thread_lengths(self) -> dict[Container, int]:
        """Map each post to the length of its thread. Posts are matching siblings with a byline followed by prose."""
        is_byline = [
            element.tag not in _HEADING_TAGS and len(text) <= _BYLINE_CHARS
            for element, text in self._blocks
        ] + [False]
        return {
            post: len(posts)
            for container in self._containers
            for posts in container.children.values()
            if len(posts) > 2 and posts[0].tag in ("article", "div", "li")
            if all(is_byline[post.start] for post in posts)
            and not all(is_byline[post.start + 1] for post in posts[:-1])
            for post in posts
        }

    def _score(self) -> None:
        """Score containers by `mass`: non-link text length, decayed by depth. Boilerplate adds nothing to its parent.

        Link lists also count as boilerplate. A container with the headline and most of the text does not, regardless
        of its labels. A thread contributes only the average mass of its posts.
        """
        self._mark_comment_sections()
        thread_lengths = self._thread_lengths()
        page_chars = sum(container.chars for container in self._containers)
        for container in self._containers:
            container.mass = max(
                container.chars - container.linked_chars, container.chars / 10
            )
        headline_ancestors = set()
        for container in reversed(self._containers):
            parent = container.parent
            is_headline = container.tag == "h1" and container.chars > 0
            if (
                container in headline_ancestors
                and container.chars > page_chars / 2
                and container.tag != "header"
            ):
                container.is_furniture = False
            elif (
                container.links > 1
                and container.tag not in _PARAGRAPH_TAGS
                and container not in headline_ancestors
            ):
                container.is_furniture |= (
                    container.linked_chars > _MENU_LINK_DENSITY * container.chars
                )
            is_fragment = (
                container.tag in _TEXT_BLOCK_TAGS
                or container.tag == "header"
                or bool(parent and parent.in_article)
            )
            headline_weight = (
                _HEADED_ARTICLE_WEIGHT
                if container.tag == "article"
                else _HEADLINE_WEIGHT
            )
            weight = (
                _ARTICLE_WEIGHT**container.is_article
                * headline_weight**container.has_headline
            )
            container.score = (
                0
                if is_fragment or (parent and container.is_furniture)
                else container.mass * weight
            )
            if parent and not container.is_furniture:
                parent.chars += container.chars
                parent.linked_chars += container.linked_chars
                parent.links += container.links
                parent.mass += (
                    container.mass
                    * (1 if is_fragment else _SCORE_PROPAGATION_FACTOR)
                    / thread_lengths.get(container, 1)
                )
                parent.has_headline |= (
                    bool(parent.parent)
                    and is_fragment
                    and (is_headline or container.has_headline)
                )
                headline_ancestors.update(
                    [parent] if is_headline or container in headline_ancestors else []
                )

        # Inside boilerplate, only containers marked as articles stay candidates, e.g. when a form wraps the whole page.
        for container in self._containers[1:]:
            if container.is_furniture or container.parent in self._furnished:
                self._furnished.add(container)
                container.score *= _BOILERPLATE_WEIGHT if container.is_article else 0


def _describe_element(tag: str, attributes: dict) -> tuple[list[str], bool]:
    """Return an element's labels and whether it is hidden. Heading ids are ignored, as they just repeat the text."""
    names = (
        ("class", "role", "itemprop")
        if tag in _HEADING_TAGS
        else ("class", "role", "itemprop", "id")
    )
    labels = " ".join(attributes.get(name) or "" for name in names).split()
    hidden_by_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    hidden_by_style = bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    return [
        label for label in labels if not label.startswith(_IGNORED_LABEL_PREFIXES)
    ], hidden_by_attr or hidden_by_style


def _words(labels: list[str]) -> str:
    """Tokenize labels into lowercase words: `adSlot-2` becomes "ad slot"; generated names like `x9ad3f` are dropped."""
    parts = (
        part.rstrip("0123456789")
        for label in labels
        for part in re.split("[-_]", label)
    )
    return " ".join(
        re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(filter(str.isalpha, parts)))
    ).lower()
