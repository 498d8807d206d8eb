"""Rule-based detection of HTML boilerplate from tags, class names and visible labels.

Entropy cannot detect adverts and reader comments because, like articles, they vary between pages.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

# Tags, and keywords in roles, ids and class names, that mark a DOM subtree as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies dialog disqus footer gdpr masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
CELL_TAGS = frozenset("dd dt li td th tr".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|is|no|with|without|tag|category)[-_]\S+")
_GENERATED_NAME = re.compile(r"(?<![^\W_])(?=[^\W_]*\d[a-zA-Z])[^\W_]+")

# Matches whole blocks that label an advert, a comments or related-links section, or one comment.
_LABEL = re.compile(
    r"""\W*(?:
        (?P<advert> ad | advert | advertisement | sponsored (?:\ content|\ links?)? )
      | (?P<thread> (?:\d+\ )? (?:readers?'?\ |user\ )? comments
          | \d+\ (?:comment|repl(?:y|ies)|responses?) | leave\ a\ (?:comment|reply)
          | related\ (?:articles|posts|stories) | you\ (?:may|might)\ also\ like )
      | (?P<reply> reply )
    )[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)
_MAX_LABEL_CHARS = 40
_MAX_ADVERT_BLOCKS = 3


class Block(NamedTuple):
    """A text block with its element's index and its tag (`a` if the whole block is link text)."""

    element: int
    text: str
    tag: str


def tokenize_names(names: Iterable[str]) -> list[str]:
    """Split class names and ids into lowercase words, skipping state and auto-generated names."""
    stable_names = _GENERATED_NAME.sub("", _STATE_CLASS.sub("", " ".join(names)))
    return [word.lower() for word in _NAME_WORD.findall(stable_names)]


def drop_labelled_boilerplate(
    blocks: list[Block], parents: Sequence[int]
) -> list[Block]:
    """Drop blocks marked as boilerplate by a label such as "Advertisement" or "3 comments".

    Args:
        parents: The index of each element's parent. Parents precede their children.
    """
    labels = [
        (idx, match.lastgroup)
        for idx, block in enumerate(blocks)
        if len(block.text) <= _MAX_LABEL_CHARS and block.tag not in CELL_TAGS
        if (match := _LABEL.fullmatch(block.text))
    ]
    if not labels:
        return blocks
    deltas = [0] * (len(blocks) + 1)
    for start, stop in _find_labelled_ranges(blocks, parents, labels):
        deltas[start] += 1
        deltas[stop] -= 1
    return [
        block for block, coverage in zip(blocks, accumulate(deltas)) if not coverage
    ]


def _find_labelled_ranges(
    blocks: Sequence[Block], parents: Sequence[int], labels: Sequence[tuple[int, str]]
) -> Iterator[tuple[int, int]]:
    """Yield the block range each label covers, never including a headline or the first prose."""
    starts, stops = _element_block_ranges(blocks, parents)
    n_headlines = list(accumulate((block.tag == "h1" for block in blocks), initial=0))
    follows_prose = [False]
    for _, text, tag in blocks:
        follows_prose.append(
            tag != "h1" and (follows_prose[-1] or len(text) > _MAX_LABEL_CHARS)
        )

    for idx, kind in labels:
        container, _, tag = blocks[idx]
        while container and stops[container] - starts[container] == 1:
            container = parents[container]
        start, stop = starts[container], stops[container]
        if kind == "reply":
            is_boilerplate = tag == "a" and follows_prose[start]
        elif kind == "advert":
            is_boilerplate = True
            if start < idx or stop - idx > _MAX_ADVERT_BLOCKS or not follows_prose[idx]:
                start, stop = idx, idx + 1
        elif tag in SUBHEADING_TAGS:
            # A heading between paragraphs of the same container is an article subheading.
            is_boilerplate = (
                start == idx or stop == idx + 1 or blocks[idx + 1].element != container
            )
            start = idx
        else:
            is_boilerplate = tag != "a" and start == idx and follows_prose[idx]
        if (
            is_boilerplate
            and n_headlines[start] == n_headlines[stop]
            and stop - start < len(blocks)
        ):
            yield start, stop


def _element_block_ranges(
    blocks: Sequence[Block], parents: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the start and exclusive stop block indices of each element's subtree."""
    starts = [len(blocks)] * len(parents)
    stops = [0] * len(parents)
    for idx, (element, _, _) in enumerate(blocks):
        starts[element], stops[element] = min(starts[element], idx), idx + 1
    for element in reversed(range(1, len(parents))):
        parent = parents[element]
        starts[parent] = min(starts[parent], starts[element])
        stops[parent] = max(stops[parent], stops[element])
    return starts, stops
