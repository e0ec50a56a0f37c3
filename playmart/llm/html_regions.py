"""Classify page regions as article or boilerplate using markup and layout heuristics."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from enum import Enum
from itertools import chain, takewhile

from playmart.llm.html_blocks import HEADINGS, Block, Element, Page

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search status toolbar""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adv advert advertisement advertising adverts alert aside banner
    breadcrumb breadcrumbs byline comment commentlist comments consent cookie cookies copyright
    disclaimer discussion disqus foot footer gdpr legal login masthead menu menus meta modal nav
    navbar navigation newsletter notice notices overlay pager pagination popup promo promoted
    promotion rail recommended related replies reply respond search share sharing side sidebar
    signup social sponsor sponsored subscribe tags teaser toolbar topbar trending widget""".split()
)
# These indicate the site header when outside an article, but the article's title when inside one.
_HEADER_WORDS = frozenset("head header logo top".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Modifier classes such as has-sidebar or tag-cookies do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CONTAINERS = frozenset(
    ["", *"article body center div form html main section td".split()]
)
# Maximum byline (author and date) length and minimum paragraph length, in characters.
_SIGNATURE, _PARAGRAPH = 50, 80


class Region(Enum):
    """The type of page region that an element belongs to."""

    FURNITURE = "marked as a menu, advert, comment or the like"
    OUTSIDE = (
        "unmarked, but away from the marked article or shaped like a reader's post"
    )
    UNKNOWN = "unmarked, and no marked article tells against it"
    HINTED = "named like content"
    ARTICLE = "marked as the article"


class PageLayout:
    """The regions, main content and title detected on a page.

    Attributes:
        regions: the region of every element.
        core: the elements in the article, falling back to the most text-dense container.
        title: the main heading's block, if one appears at or just before the start of the core.
    """

    def __init__(self, page: Page):
        self._page = page
        self._prose = Counter()
        for block in page.blocks:
            self._prose[block.element] += len(block.text) * (1 - block.link_density)
        self._landmarks = {element: set() for element in page.elements}
        for element in reversed(page.elements[1:]):
            self._prose[element.parent] += self._prose[element]
            self._landmarks[element.parent] |= self._landmarks[element]
            if landmark := _landmark(element):
                self._landmarks[element.parent].add(landmark)
        self.regions = self._regions()
        self.core = {
            element
            for element, region in self.regions.items()
            if region is Region.ARTICLE
        }
        if not self.core:
            self.regions |= dict.fromkeys(self._unmarked_posts(), Region.OUTSIDE)
            self.core = self._densest()
        self.title = self._title()

    def _regions(self) -> dict[Element, Region]:
        root, *elements = self._page.elements
        regions = {root: Region.UNKNOWN}
        content_landmarks = []
        for element in elements:
            region = regions[element.parent]
            words = _name_words(element)
            if region is not Region.FURNITURE:
                if self._is_furniture(
                    element, words, in_content=region is Region.HINTED
                ):
                    region = Region.FURNITURE
                elif _landmark(element) in ("article", "main"):
                    region = Region.HINTED
                    content_landmarks.append(element)
                elif words & _ARTICLE_WORDS:
                    region = Region.HINTED
            regions[element] = region
        if not content_landmarks:
            return regions

        article_roots = self._articles(content_landmarks)
        # The HTML standard represents comments on an article as nested <article> elements.
        titled_roots = {
            node
            for node in article_roots
            if node.tag == "article" and "h1" in self._landmarks[node]
        }
        nested_articles = {
            element
            for element in self._within(titled_roots) - article_roots
            if element.tag == "article"
        }
        article_elements = self._within(article_roots) - self._within(nested_articles)
        main_elements = self._within(
            {element for element in content_landmarks if _landmark(element) == "main"}
        )
        for element, region in regions.items():
            if region is not Region.FURNITURE:
                fallback = (
                    Region.UNKNOWN if element in main_elements else Region.OUTSIDE
                )
                regions[element] = (
                    Region.ARTICLE if element in article_elements else fallback
                )
        return regions

    def _is_furniture(
        self, element: Element, words: set[str], in_content: bool
    ) -> bool:
        """Check for boilerplate markup, excluding wrappers and unclosed tags around the article."""
        landmarks = self._landmarks[element]
        if (
            "main" in landmarks
            or {"article", "h1"} <= landmarks
            or _landmark(element) == "main"
        ):
            return False
        if element.attributes.get("role") in _BOILERPLATE_ROLES:
            return True
        if element.tag in _BOILERPLATE_TAGS:
            return not (
                element.tag == "header" and in_content and "nav" not in landmarks
            )
        if words & _HEADER_WORDS and not (
            in_content or words & _ARTICLE_WORDS - {"main"}
        ):
            return True
        if element.tag == "form" or words & _BOILERPLATE_WORDS:
            has_most_text = (
                2 * self._prose[element] > self._prose[self._page.elements[0]]
            )
            return not (
                "h1" in landmarks and (has_most_text or element.tag == "article")
            )
        return False

    def _articles(self, content_landmarks: list[Element]) -> set[Element]:
        """Select the article landmarks, excluding short teasers, or fall back to main landmarks."""
        articles = [
            element for element in content_landmarks if _landmark(element) == "article"
        ]
        mains = [
            element for element in content_landmarks if _landmark(element) == "main"
        ]
        with_h1 = [element for element in articles if "h1" in self._landmarks[element]]
        with_h1 = with_h1 or [
            element for element in mains if "h1" in self._landmarks[element]
        ]
        candidates = with_h1 or articles or mains
        max_text_length = max(self._prose[element] for element in candidates)
        return {
            element
            for element in candidates
            if 3 * self._prose[element] >= max_text_length
        }

    def _unmarked_posts(self) -> set[Element]:
        """Return the elements of likely user comments that have no identifying markup.

        Comments are detected as sibling divs or sections that share a class, follow the first
        paragraph and each start with a byline.
        """
        block_ranges, first_paragraph_index = {}, None
        for index, block in enumerate(self._page.blocks):
            if self.regions[block.element] is Region.FURNITURE:
                continue
            if (
                first_paragraph_index is None
                and len(block.text) * (1 - block.link_density) >= _PARAGRAPH
            ):
                first_paragraph_index = index
            parent = block.element.box.parent
            for element in (block.element.box, parent, parent and parent.parent):
                if (
                    element
                    and element.tag in ("div", "section")
                    and not self._landmarks[element]
                ):
                    block_ranges.setdefault(element, [index, index])[1] = index

        sibling_groups = defaultdict(list)
        for element, (first, last) in block_ranges.items():
            if (
                first_paragraph_index is not None
                and first_paragraph_index < first < last
            ):
                if _is_signature(self._page.blocks[first]):
                    sibling_groups[
                        element.parent, element.attributes.get("class")
                    ].append(element)
        posts = self._within(
            {
                post
                for group in sibling_groups.values()
                if len(group) > 1
                for post in group
            }
        )
        return {
            element
            for element in posts
            if self.regions[element] is not Region.FURNITURE
        }

    def _title(self) -> Block | None:
        blocks = self._page.blocks
        start = next(
            (i for i, block in enumerate(blocks) if block.element in self.core), 0
        )
        # Stop at a navigation menu: a heading before it belongs to the site, not the article.
        preceding = takewhile(
            lambda block: block.link_density < 0.5, blocks[:start][:-4:-1]
        )
        candidates = chain(blocks[start : start + 3], preceding)
        return next(
            (block for block in candidates if block.element.box.tag == "h1"), None
        )

    def _densest(self) -> set[Element]:
        """Return the elements in the most text-dense container, favouring containers with an h1."""
        scores = Counter()
        for block in self._page.blocks:
            if self.regions[block.element] in (Region.FURNITURE, Region.OUTSIDE):
                continue
            non_link_chars, element = (
                len(block.text) * (1 - block.link_density),
                block.element.box,
            )
            for weight in (0.75, 1, 0.4, 0.2):
                if element and element.tag in _CONTAINERS:
                    heading_boost = 3 if "h1" in self._landmarks[element] else 1
                    scores[element] += non_link_chars * weight * heading_boost
                element = element and element.parent
        best = max(scores, key=scores.get, default=None)
        if best and best.tag == "section":
            siblings = (element for element in scores if element.parent is best.parent)
            return self._within(
                {element for element in siblings if element.tag == "section"}
            )
        return self._within({best} if best else set())

    def _within(self, roots: set[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._page.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements


def _is_signature(block: Block) -> bool:
    is_label = block.element.box.tag not in (*HEADINGS, "li", "td", "th", "dt")
    return is_label and len(block.text) <= _SIGNATURE and block.text[-1] not in ".!?"


def _landmark(element: Element) -> str | None:
    if element.is_unseen:
        return None
    if element.tag in ("article", "main", "h1", "nav"):
        return element.tag
    role = element.attributes.get("role")
    return role if role in ("article", "main") else None


def _name_words(element: Element) -> set[str]:
    # Ignore html/body classes (they describe the whole page) and heading ids (they repeat the text).
    if not element.attributes or element.tag in ("html", "body"):
        return set()
    names = _MODIFIER_CLASS.sub("", element.attributes.get("class", ""))
    if element.tag not in HEADINGS:
        names += " " + element.attributes.get("id", "")
    return {word.lower() for word in _WORD.findall(names)}
