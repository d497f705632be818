"""Leaf blocks of an HTML page: pieces of running text with the elements around them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that stay inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
HIDDEN = frozenset("script style template noscript svg iframe object canvas".split())
NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text with single spaces, the names around it, and its share of linked characters."""

    text: str
    around: frozenset[str]
    parent: int
    linked: float


class BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str], int]] = []
        self.pieces: list[str] = []
        self.link_chars = self.links = self.hidden = self.elements = 0

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            around = self.open[-1][1] if self.open else frozenset()
            parent = next((number for tag, _, number in reversed(self.open) if tag not in ("p", "li")), 0)
            self.blocks.append(Block(text, around, parent, min(1.0, self.link_chars / len(text))))
        self.pieces, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.pieces.append(" ")
            return
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            return
        self.flush()
        if tag == "p":
            self.close_element("p")
        self.elements += 1
        names = {tag}
        for key, value in attributes:
            if key in ("class", "id", "role") and value:
                names.update(f".{name}" for name in NAME.findall(value.lower()))
        around = self.open[-1][1] if self.open else frozenset()
        self.open.append((tag, around | names, self.elements))
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in VOID:
            return
        self.flush()
        self.close_element(tag)

    def close_element(self, tag: str) -> None:
        """Close the innermost ``tag`` and all that it holds; a paragraph never closes what surrounds it."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.hidden -= sum(entry[0] in HIDDEN for entry in self.open[at:])
                del self.open[at:]
                return
            if tag == "p" and self.open[at][0] not in ("li", "dd", "dt"):
                return

    def finish(self) -> None:
        """Take what follows the last tag."""
        self.close()
        self.flush()

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        self.pieces.append(data)
        if self.links:
            self.link_chars += len(data.strip())


def leaf_blocks(html: str) -> list[Block]:
    """The page's blocks in page order; scripts, styles, comments and markup are gone, references decoded."""
    parser = BlockParser()
    parser.feed(html)
    parser.finish()
    return parser.blocks
