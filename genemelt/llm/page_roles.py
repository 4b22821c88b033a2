"""Distinguish a page's main content from boilerplate using its HTML markup."""

import re

from genemelt.llm.dom import Element

# Tags, ARIA roles and class name keywords that indicate an element's purpose.
MAIN_KINDS = frozenset({"article", "main"})
PERIPHERAL_TAGS = frozenset("aside dialog footer form header menu nav".split())
PERIPHERAL_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
PERIPHERAL_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer foot footer header login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
PERIPHERAL_WEIGHT = 0.1

# Fraction of the prose a main content candidate must exceed: as one of several, or as the only one.
_LEADING_SHARE, _SOLE_SHARE = 0.5, 0.05
_NAME_WORD = re.compile(r"[a-z]+")
_STATE_NAME = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S*")


def weighted_prose(elements: list[Element]) -> list[float]:
    """Return each element's weighted count of non-link characters, excluding descendants.

    Text is down-weighted inside peripheral elements, and outside the main content if the page
    declares any.
    """
    prose_chars = [max(element.chars - element.link_chars, 0) for element in elements]
    is_peripheral = _flag_peripheral_elements(elements, prose_chars)
    main_range = _find_main_content(
        elements,
        [
            0 if excluded else chars
            for excluded, chars in zip(is_peripheral, prose_chars)
        ],
    )
    return [
        chars * (1.0 if i in main_range and not is_peripheral[i] else PERIPHERAL_WEIGHT)
        for i, chars in enumerate(prose_chars)
    ]


def _flag_peripheral_elements(
    elements: list[Element], prose_chars: list[int]
) -> list[bool]:
    """Flag elements with a peripheral tag, role or class name, along with their descendants.

    An article's own header is exempt because it holds the title. So are page wrappers, since a
    form or an element with a peripheral class name may enclose the whole page.
    """
    subtree_chars = _subtree_sums(elements, prose_chars)
    landmark_counts = _subtree_sums(
        elements, [e.has_title or "main" in (e.tag, e.role) for e in elements]
    )
    is_peripheral, in_main = [False], [False]
    for i, element in enumerate(elements[1:], 1):
        markers = (
            set(_NAME_WORD.findall(_STATE_NAME.sub("", element.names)))
            & PERIPHERAL_WORDS
        )
        markers |= {element.tag} & PERIPHERAL_TAGS | {element.role} & PERIPHERAL_ROLES
        is_title = markers == {"header"} and in_main[element.parent]
        wraps_page = (
            "header" not in markers
            and landmark_counts[i]
            and 2 * subtree_chars[i] > subtree_chars[0]
        )
        is_peripheral.append(
            is_peripheral[element.parent]
            or bool(markers)
            and not (is_title or wraps_page)
        )
        in_main.append(in_main[element.parent] or _is_main(element))
    return is_peripheral


def _find_main_content(elements: list[Element], prose_chars: list[int]) -> range:
    """Return the index range of the innermost dominant main/article subtree, or the whole page."""
    subtree_chars = _subtree_sums(elements, prose_chars)
    subtree_sizes = _subtree_sums(elements, [1] * len(elements))
    root = 0
    while True:
        candidates, i = [], root + 1
        while i < root + subtree_sizes[root]:
            is_candidate = _is_main(elements[i]) and subtree_chars[i] > 0
            candidates += [i] * is_candidate
            i += subtree_sizes[i] if is_candidate else 1
        best_candidate = max(candidates, key=subtree_chars.__getitem__, default=None)
        min_share = _SOLE_SHARE if len(candidates) == 1 else _LEADING_SHARE
        if (
            best_candidate is None
            or subtree_chars[best_candidate] <= min_share * subtree_chars[root]
        ):
            return range(root, root + subtree_sizes[root])
        root = best_candidate


def _is_main(element: Element) -> bool:
    return element.tag in MAIN_KINDS or element.role in MAIN_KINDS


def _subtree_sums(elements: list[Element], values: list[int]) -> list[int]:
    sums = list(values)
    for i in range(len(elements) - 1, 0, -1):
        sums[elements[i].parent] += sums[i]
    return sums
