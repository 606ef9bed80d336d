"""Web pages as sequences of text blocks, each with the path of elements around it."""

from __future__ import annotations

import re
from html import unescape

# Elements whose content is no text of the page.
_SILENT = "script|style|title|template|noscript|iframe|textarea|svg|select|object"
# What starts like a tag always matches, to its ">", the next "<" or the end, so broken markup is read once as well.
_PIECES = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)(?:["'][^<>]*+)?+>?|<[!?/][^>]*+>?|[^<]+|<""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements within a line of text; all others end a block.
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
# An open element of these kinds ends where another one of the same kind starts.
_SIBLINGS = frozenset("p li dt dd tr td th option".split())

# An element that would lie deeper takes the place of the innermost one, as in browsers; its text stays.
DEPTH = 64


def page_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """Path and text of every block in page order, white space made single and references decoded.

    A path names the elements around the block from the outermost, each followed
    by the words of its class, id and role.
    """
    found, parts = [], []
    # Open elements, each with the path down to it.
    stack: list[tuple[str, tuple[str, ...]]] = [("", ())]

    def end_block() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append((stack[-1][1], text))
            parts.clear()

    for piece in _PIECES.finditer(html):
        name = piece[3]
        if name is None:
            text = piece[0]
            if text[0] != "<" or text == "<":
                parts.append(text)
            elif piece[1]:
                end_block()
            continue
        name = name.lower()
        if name in _INLINE:
            continue
        end_block()
        if piece[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif name not in _EMPTY:
            if (name in _SIBLINGS and stack[-1][0] == name) or len(stack) > DEPTH:
                stack.pop()
            names = " ".join("".join(m) for m in _NAMES.findall(piece[4])).lower().split() if piece[4] else []
            stack.append((name, (*stack[-1][1], name, *("." + n for n in names))))
    end_block()
    return found
