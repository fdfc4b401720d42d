"""Extract article text by removing the template boilerplate shared by a host's pages."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from basketkin.llm.kernels.markup import HEADING_TAGS, Block, Element, parse_page
from basketkin.llm.kernels.suffixes import Shard
from basketkin.llm.kernels.text import lengths_to_offsets, flatten_lists

# Token streams store a 16-bit hash per token. Two runs match only if all their hashes match.
TOKEN_DTYPE = np.dtype("<u2")
_BLOCK_DTYPE = np.dtype(
    [("slot", "<i8"), ("passage", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
# Prose tags count as content even if their text is a single link. Plain tags make up user comments.
_CELL_TAGS = frozenset({"td", "th"})
_PROSE_TAGS = (
    HEADING_TAGS
    | _CELL_TAGS
    | frozenset("blockquote caption dd dt figcaption p pre".split())
)
_PLAIN_TAGS = frozenset({"div", "p"})
_COMMENTS_TITLE = re.compile(
    r"(?i)[\d\W]*(?:reader |user )?(?:comments?|replies)[\d\W]*"
)


@dataclass(frozen=True)
class RepeatRules:
    """Thresholds for classifying repeated text as boilerplate.

    A repeat is a run of `min_run` tags and words that occurs on multiple distinct pages. A template
    slot is boilerplate if it occurs on `min_pages` pages and repeats cover `slot_share` of its
    words (e.g. rotating ads).

    Because articles also quote each other, a block in any other slot is boilerplate only if it
    occurs on `min_quoting_pages` pages and on `page_share` of the host's pages, or fills its slot
    on that many pages and on `page_share` of the pages with that slot.

    If these rules would remove all of a page's headings and `copy_share` of its text, the matching
    pages are treated as revisions of that page and counted once.
    """

    min_run: int = 8
    min_pages: int = 3
    slot_share: float = 0.7
    min_quoting_pages: int = 5
    page_share: float = 0.8
    copy_share: float = 0.8


def tokenize_pages(
    hosts: Sequence[str], pages: Sequence[str], seen_ids: set[int], rules: RepeatRules
) -> tuple[list, list, list]:
    """Return the ID, serialized token stream and serialized block spans of each page.

    Pages with the same host and blocks share an ID. Pages already in `seen_ids` get None for their
    stream and spans. New IDs are added to `seen_ids` in place.
    """
    page_ids, streams, packed_spans = [], [], []
    for host, html in zip(hosts, pages):
        tokens, blocks = _extract_candidate_blocks(html)
        content = "\n".join(
            [host, *(f"{block.element.slot} {block.text}" for block in blocks)]
        )
        page_ids.append(xxh3_64_intdigest(content.encode()) >> 1)
        is_new = page_ids[-1] not in seen_ids
        seen_ids.add(page_ids[-1])
        spans = [
            (b.element.slot, _hash_passage(tokens, b, rules), b.start, b.end)
            for b in blocks
        ]
        streams.append(tokens if is_new else None)
        packed_spans.append(np.array(spans, _BLOCK_DTYPE).tobytes() if is_new else None)
    tokens, offsets = flatten_lists(pa.array(streams, pa.large_list(pa.large_string())))
    encoded = tokens.cast(pa.large_binary()).dictionary_encode()
    unique_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, unique_tokens), np.uint64).astype(
        TOKEN_DTYPE
    )
    parts = np.split(hashes[encoded.indices.to_numpy()], offsets[1:-1])
    return (
        page_ids,
        [stream and part.tobytes() for stream, part in zip(streams, parts)],
        packed_spans,
    )


def load_shard(pages: pa.Table, rules: RepeatRules) -> tuple[list[int], Shard]:
    """Deduplicate the pages that have a token stream and return their row indices and `Shard`."""
    page_ids = pages["identity"].to_pylist()
    tokens = pages["tokens"].to_pylist()
    row_by_id = {
        page_ids[row]: row for row, stream in enumerate(tokens) if stream is not None
    }
    streams = [np.frombuffer(tokens[row], TOKEN_DTYPE) for row in row_by_id.values()]
    return list(row_by_id.values()), Shard(
        streams, rules.min_run, pages["buckets"][0].as_py()
    )


def compute_page_coverage(
    stream: bytes, packed_spans: bytes, page_counts: np.ndarray, rules: RepeatRules
) -> tuple[list, list]:
    """Compute one page's contribution to its host's repeat statistics.

    `page_counts` holds the number of pages that share each token. Returns (slot, word count,
    repeated word count) per slot, and (passage, page count, slot, fingerprint) per frequent
    passage. The fingerprint hashes only the repeated words, so it stays the same for a notice
    whose date or number varies between pages.
    """
    tokens = np.frombuffer(stream, TOKEN_DTYPE)
    cum_repeated = lengths_to_offsets(page_counts > 1)
    cum_frequent = lengths_to_offsets(page_counts >= rules.min_quoting_pages)
    word_counts = Counter()
    repeat_counts = Counter()
    passages = []
    for slot, passage, start, end in np.frombuffer(packed_spans, _BLOCK_DTYPE).tolist():
        word_counts[slot] += end - start
        repeat_counts[slot] += int(cum_repeated[end] - cum_repeated[start])
        min_tokens = max(math.ceil(rules.slot_share * (end - start)), 1)
        if cum_frequent[end] - cum_frequent[start] >= min_tokens:
            num_pages = int(np.sort(page_counts[start:end])[-min_tokens])
            shared_tokens = tokens[start:end][
                page_counts[start:end] >= num_pages
            ].tobytes()
            passages.append(
                (passage, num_pages, slot, xxh3_64_intdigest(shared_tokens) >> 1)
            )
    return [
        (slot, count, repeat_counts[slot]) for slot, count in word_counts.items()
    ], passages


def main_text(
    html: str, findings: Sequence[Mapping] = (), rules: RepeatRules = RepeatRules()
) -> str:
    """Extract a page's main text using the boilerplate `findings` for its host.

    Each finding's `part` is either a slot, with a `repeated` ratio and a `template` flag, or a
    passage that occurs on most of the host's pages or on most of the pages with its slot.
    """
    repeat_ratios = {
        row["part"]: row["repeated"] for row in findings if row["repeated"] is not None
    }
    unique_ratios = defaultdict(
        lambda: 1.0, {slot: 1 - ratio for slot, ratio in repeat_ratios.items()}
    )
    template_slots = {row["part"] for row in findings if row["template"]}
    tokens, blocks = _extract_candidate_blocks(html)
    template_blocks, notices = {
        block for block in blocks if block.element.slot in template_slots
    }, set()
    if common_passages := {row["part"] for row in findings} - repeat_ratios.keys():
        notices = {
            block
            for block in blocks
            if _hash_passage(tokens, block, rules) in common_passages
        }
    if _is_revision(blocks, template_blocks | notices, rules):
        return main_text(html, (), rules)
    if not (candidates := [block for block in blocks if block not in notices]):
        return ""
    body = _select_body_blocks(candidates, unique_ratios)
    slot = body[0].element.slot
    if (
        body[0].element.article is None
        and slot in template_slots
        and not unique_ratios[slot]
    ):
        return ""
    headline = [
        b for b in candidates if b.element.tag == "h1" and b.number <= body[0].number
    ][-1:]
    repeats = notices | {
        block for block in template_blocks if block.element.slot != slot
    }
    content_blocks = _select_unique_blocks(
        _select_article_blocks(blocks, headline, body), repeats.difference(headline)
    )
    return "\n".join(block.text for block in content_blocks)


def _hash_passage(tokens: list[str], block: Block, rules: RepeatRules) -> int:
    """Hash a block together with the surrounding tokens that an overlapping run can include."""
    context_size = rules.min_run - 1
    before = tokens[max(block.start - context_size, 0) : block.start]
    after = tokens[block.end : block.end + context_size]
    return (
        xxh3_64_intdigest("\n".join([*before, "", block.text, "", *after]).encode())
        >> 1
    )


def _extract_candidate_blocks(html: str) -> tuple[list[str], list[Block]]:
    """Return a page's tokens and blocks, dropping blocks whose markup marks them as non-content."""
    tokens, blocks = parse_page(html)
    return tokens, [
        block for block in blocks if not (block.surrounding or _is_menu_item(block))
    ]


def _is_menu_item(block: Block) -> bool:
    return block.link_share > 0.7 and block.element.tag not in _PROSE_TAGS


def _is_revision(blocks: list[Block], repeats: set[Block], rules: RepeatRules) -> bool:
    headings = {block for block in blocks if block.element.tag in HEADING_TAGS}
    repeated, total = (
        sum(len(block.text) for block in group) for group in (repeats, blocks)
    )
    return (
        bool(headings) and headings <= repeats and repeated >= rules.copy_share * total
    )


def _select_article_blocks(
    blocks: list[Block], headline: list[Block], body: list[Block]
) -> list[Block]:
    """Select blocks from the headline through the body's `article`, `main` or nearest container."""
    ancestors = [e for e in body[0].element.lineage() if e.holds(body[-1])]
    semantic_root = body[0].element.article or next(
        (e for e in ancestors if e.tag == "main"), None
    )
    containers = [e for e in ancestors if e.tag not in ("p", "section")] or ancestors
    headline_containers = (
        e
        for e in containers
        if all(map(e.holds, headline)) and e.tag not in ("", "html", "body")
    )
    container = semantic_root or next(headline_containers, containers[0])
    start = min([container.start, *(block.number for block in headline)])
    candidates = [block for block in blocks if start <= block.number < container.end]
    selected = [block for block in candidates if block.number <= body[-1].number]
    trailing = []
    for block in candidates[len(selected) :]:
        if (
            not trailing
            or trailing[-1][0].holds(body[-1])
            or not trailing[-1][0].holds(block)
        ):
            branch = takewhile(lambda e: not e.holds(body[-1]), block.element.lineage())
            trailing.append(([block.element, *branch][-1], []))
        trailing[-1][1].append(block)
    # Inside an explicit `article` or `main`, one extra nesting level does not indicate comments.
    max_depth = (
        body[-1].element.depth + bool(semantic_root) if len(body) > 1 else math.inf
    )
    return selected + [
        b
        for root, group in trailing
        if not _is_comment_section(root, group, max_depth)
        for b in group
    ]


def _is_comment_section(
    container: Element, blocks: list[Block], max_depth: float
) -> bool:
    """Check if a container after the body has a comments heading or only nested plain text."""
    if blocks[0].element.tag in HEADING_TAGS:
        return len(blocks) > 1 and bool(_COMMENTS_TITLE.fullmatch(blocks[0].text))
    is_plain = container.tag == "div" and all(
        block.element.tag in _PLAIN_TAGS for block in blocks
    )
    return is_plain and any(block.element.depth > max_depth for block in blocks)


def _select_unique_blocks(blocks: list[Block], repeats: set[Block]) -> list[Block]:
    """Select non-repeated blocks, along with their headings and the other cells of their tables."""
    tables = {
        _find_enclosing_table(block) for block in blocks if block not in repeats
    } - {None}
    selected = []
    for block in reversed(blocks):
        is_adjacent_heading = (
            block.element.tag in HEADING_TAGS
            and selected
            and selected[-1].number == block.number + 1
        )
        is_section_heading = is_adjacent_heading and block.element.parent.holds(
            selected[-1]
        )
        if (
            block not in repeats
            or is_section_heading
            or _find_enclosing_table(block) in tables
        ):
            selected.append(block)
    return selected[::-1]


def _find_enclosing_table(block: Block) -> Element | None:
    ancestors = block.element.lineage() if block.element.tag in _CELL_TAGS else ()
    return next((element for element in ancestors if element.tag == "table"), None)


def _select_body_blocks(
    blocks: list[Block], unique_ratios: dict[int, float]
) -> list[Block]:
    """Select the blocks of the first slot with substantial unique text.

    Taking the first skips user comments, which follow the body but may be longer. Text scores
    higher inside an `article` or in the container of the page's own headline.
    """
    elements = (block.element for block in blocks)
    headlines = (e for e in elements if e.tag == "h1" and unique_ratios[e.slot])
    container = next((headline.parent for headline in headlines), None)
    groups: dict[tuple, list[Block]] = {}
    for block in blocks:
        groups.setdefault((block.element.slot, block.element.article), []).append(block)

    def score_group(group: list[Block]) -> float:
        element = group[0].element
        prose_length = sum(
            len(block.text) * max(1 - block.link_share, 0.01) for block in group
        )
        has_headline = container is not None and container.holds(group[0])
        boost = (10 if element.article else 1) * (10 if has_headline else 1)
        heading_penalty = 0.01 if element.tag in HEADING_TAGS else 1
        return (
            prose_length
            * max(unique_ratios[element.slot], 0.01)
            * boost
            * heading_penalty
        )

    min_score = max(map(score_group, groups.values())) / 3
    return next(group for group in groups.values() if score_group(group) >= min_score)
