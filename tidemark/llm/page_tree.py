"""Web pages as block trees: parsing, skeletons and their alignment."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)", re.I)
UNSEEN = re.compile(r"aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
# Elements whose content is no text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "annotation", "annotation-xml", "object", "canvas", "select", "button"}
# Of those, the ones that run to the end of the page if nothing closes them, and the ones that hold no blocks.
TO_THE_END, WITHOUT_BLOCKS = {"script", "style", "title", "textarea", "iframe"}, {"select", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = set("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
# Elements that an opening tag closes when they are still open in the same container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "tbody": {"thead", "tbody", "tr"}, "tfoot": {"tbody", "tr"}}
BLOCK_START = re.compile(rf"<(?:button|{'|'.join(sorted(BLOCKS))})\b", re.I)
SPACED = {"br", "td", "th", "hr", "img", "option"}

NOISE_TAGS = {"nav", "aside"}
# Forms and the like may wrap a whole page, so they count as names do.
NAMED_TAGS = {"form", "fieldset", "dialog"}
FRAME_TAGS = {"header", "footer"}
NOISE_NAMES = set("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation breadcrumb breadcrumbs sidebar comment comments respond disqus cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup login share sharing social related recommended widget pagination pager search toolbar hidden".split())
FRAME_NAMES = {"header", "footer", "masthead", "copyright"}
MAIN = {"article", "main"}


class Block(NamedTuple):
    slot: int
    text: str


class Skeleton(NamedTuple):
    label: str
    children: tuple[Skeleton, ...]


def label_of(tag: str, attributes: str) -> str:
    """The tag with its class, id and role names in small letters, digits left out.

    The words of one name are joined by hyphens. ``!`` marks a hidden element.
    """
    if not attributes:
        return tag
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    names = ["-".join(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) for name in names.split()]
    return ".".join([tag, *dict.fromkeys(filter(None, names)), *["!"] * bool(UNSEEN.search(attributes) or HIDDEN.search(QUOTED.sub("''", attributes)))])


def end_of_raw(html: str, tag: str, at: int) -> int:
    """Where the page goes on after an opening tag whose content is no text.

    An element that nothing closes, or that would swallow blocks it can't hold,
    ends at the next tag.
    """
    end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
    if end and not (tag in WITHOUT_BLOCKS and BLOCK_START.search(html, at, end.start())):
        return end.end()
    following = -1 if tag in TO_THE_END else html.find("<", at)
    return len(html) if following < 0 else following


def read_page(html: str) -> tuple[str, list[Block]]:
    """The page's skeleton and its texts, one for each block that has any, in page order.

    The skeleton is the tree of block elements in which neighbours with the
    same label are one; ``slot`` numbers its nodes from the root down.
    """
    # Nodes are [label, children, slot]; a run of equal siblings shares a node.
    root: list = ["", [], 0]
    open_tags: list[tuple[str, list | None]] = [("", root)]
    pieces: list[tuple[list, str]] = []
    here, text, at = root, [], 0

    def flush() -> None:
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            pieces.append((here, joined))

    def close_to(depth: int) -> None:
        nonlocal here
        if any(node for _, node in open_tags[depth:]):
            flush()
        del open_tags[depth:]
        here = next(node for _, node in reversed(open_tags) if node)

    for m in TOKEN.finditer(html):
        if m.start() < at:
            continue
        text.append(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if depth:
                close_to(depth)
            continue
        if tag in RAW:
            if not m[3].endswith("/"):
                at = end_of_raw(html, tag, at)
            continue
        if tag in SPACED:
            text.append(" ")
        if tag in VOID:
            continue
        if tag in BLOCKS:
            shut = CLOSES.get(tag, set()) | {"p"}
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] in shut or open_tags[i][1] and open_tags[i][0] not in shut), 0)
            if depth and open_tags[depth][0] in shut:
                close_to(depth)
            flush()
            label = label_of(tag, m[3])
            siblings = here[1]
            if not siblings or siblings[-1][0] != label:
                siblings.append([label, [], 0])
            here = siblings[-1]
            open_tags.append((tag, here))
        else:
            open_tags.append((tag, None))
    text.append(html[at:])
    flush()
    written: list[str] = []
    count = 0
    # Depth first without recursion, as pages may nest deeply.
    waiting: list = [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            written.append(node)
            continue
        node[2] = count
        count += 1
        written += [node[0], "("]
        waiting += [")", *reversed(node[1])]
    return "".join(written), [Block(node[2], joined) for node, joined in pieces]


def skeleton_nodes(skeleton: str) -> list[tuple[str, int]]:
    """Label and parent of every node, in slot order."""
    nodes, parents = [], [-1]
    for label, mark in re.findall(r"([^()]*)([()])", skeleton):
        if mark == "(":
            nodes.append((label, parents[-1]))
            parents.append(len(nodes) - 1)
        else:
            parents.pop()
    return nodes


@lru_cache(maxsize=4096)
def align(page: str, reference: str) -> dict[int, int]:
    """Slots of ``reference`` for those of ``page``, by simple tree matching.

    Two nodes match if their labels do; their children are then matched in
    order so that as many nodes as possible are paired.
    """
    trees = []
    for skeleton in (page, reference):
        nodes = skeleton_nodes(skeleton)
        children: list[list[int]] = [[] for _ in nodes]
        for i, (_, parent) in enumerate(nodes):
            if parent >= 0:
                children[parent].append(i)
        trees.append((nodes, children))
    (a, below_a), (b, below_b) = trees
    size: dict[tuple[int, int], int] = {}
    chosen: dict[tuple[int, int], list[tuple[int, int]]] = {}
    # Children have larger numbers than their parents, so going down from the last node needs no recursion.
    by_label: dict[str, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        by_label.setdefault(b[j][0], []).append(j)
    for i in range(len(a) - 1, -1, -1):
        for j in by_label.get(a[i][0], []):
            left, right = below_a[i], below_b[j]
            best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
            for x, p in enumerate(left, 1):
                for y, q in enumerate(right, 1):
                    best[x][y] = max(best[x - 1][y], best[x][y - 1], best[x - 1][y - 1] + size.get((p, q), 0))
            pairs, x, y = [], len(left), len(right)
            while x and y:
                if best[x][y] == best[x - 1][y]:
                    x -= 1
                elif best[x][y] == best[x][y - 1]:
                    y -= 1
                else:
                    x, y = x - 1, y - 1
                    pairs.append((left[x], right[y]))
            size[i, j], chosen[i, j] = 1 + best[-1][-1], pairs
    out, waiting = {}, [(0, 0)] if (0, 0) in size else []
    while waiting:
        i, j = waiting.pop()
        out[i] = j
        waiting += chosen[i, j]
    return out


def content_slots(skeleton: str, sizes: dict[int, int], template: set[int]) -> list[int]:
    """The slots that hold a page's main text, of those with text.

    ``sizes`` has the characters of every slot with text, and ``template`` the
    slots whose text is the host's. Menus and hidden parts go by their tags.
    Other noise goes by its names, but names are only a hint: they never reject
    an article, nor a block with most of the text that is not template, and a
    word that is only part of a name rejects no block with an article in it.
    If the page marks an article or main part, only that part stays. Template
    goes everywhere, unless there is nothing else.
    """
    nodes = skeleton_nodes(skeleton)
    named, state = [], []
    for label, parent in nodes:
        shut, main = state[parent] if parent >= 0 else (False, False)
        tag, *names = label.split(".")
        words = {w for name in names for w in name.split("-")}
        frame = set() if main or tag in MAIN else FRAME_NAMES
        whole = tag in NAMED_TAGS or not (NOISE_NAMES | frame).isdisjoint(names)
        part = not (NOISE_NAMES | frame).isdisjoint(words)
        main = main or tag in MAIN or tag == "div" and "main" in words and not part
        if tag not in {"html", "body", "main"}:
            shut = shut or "!" in names or tag in NOISE_TAGS or tag == "footer" or not main and tag in FRAME_TAGS
        named.append((whole, part) if tag not in {"html", "body", *MAIN} else (False, False))
        state.append((shut, main))
    own = [0 if shut or i in template else sizes.get(i, 0) for i, (shut, _) in enumerate(state)]
    if any(size and main for size, (_, main) in zip(own, state, strict=True)):
        own = [size * main for size, (_, main) in zip(own, state, strict=True)]
    articles = [label.split(".")[0] in MAIN for label, _ in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        own[nodes[i][1]] += own[i]
        articles[nodes[i][1]] |= articles[i]
    noisy: list[bool] = []
    for i, (_, parent) in enumerate(nodes):
        whole, part = named[i]
        rejected = (whole or part and not articles[i]) and 2 * own[i] <= own[0]
        noisy.append(state[i][0] or rejected or parent >= 0 and noisy[parent])
    open_slots = [i for i in sorted(sizes) if not noisy[i]]
    marked = [i for i in open_slots if state[i][1]]
    return [i for i in marked if i not in template] or [i for i in open_slots if i not in template] or marked or open_slots
