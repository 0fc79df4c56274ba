"""Per-task boilerplate detection for one group of a host's pages. Spark bounds the group size upstream."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm.hashes import combine_hashes, hash_words
from tradeloom.llm.html_blocks import Zone
from tradeloom.llm.suffix_array import PassageIndex, passage_start_mask

# A passage remains a template candidate if its frequency in a group is below the threshold by up to this factor.
CANDIDATE_MARGIN = 12


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying blocks as boilerplate.

    A block is repeated if shared passages of at least ``min_tokens`` tokens cover ``covered_share`` of it. It is
    part of a template if those passages occur on ``template_share`` of the host's pages, or of the pages with the
    same layout, and on at least ``template_pages`` pages. If ``use_markup`` is false, visible blocks are classified
    by repetition alone.
    """

    min_tokens: int = 6
    covered_share: float = 0.65
    template_share: float = 0.8
    template_pages: int = 5
    use_markup: bool = True


class _Block(NamedTuple):
    number: int
    text: str
    tag: str
    zone: int
    container: int
    kinship: int
    layout: int
    words: int
    repeated: bool
    template: bool
    layout_template: bool


class _Page(NamedTuple):
    blocks: list[_Block]
    main_zones: set[int]
    body: set[_Block]


class PageGroup:
    """A group of parsed pages from one host, with the host-wide aggregates in ``host_stats``.

    ``rows`` with identical content count as one page. A page duplicated across groups is ``counted`` in only one.
    """

    def __init__(self, rows: pa.Table, host_stats: pa.Table, rules: BoilerplateRules):
        self._rows = rows
        self._told = host_stats
        self._rules = rules
        _, unique_indices, self._copy_of = np.unique(
            rows["content"].to_numpy(), return_index=True, return_inverse=True
        )
        self._parsed = rows["blocks"].take(unique_indices).combine_chunks()
        self._counted = np.bincount(self._copy_of, rows["counted"].to_numpy()) > 0
        self._is_whole_host = not rows["host_pages"][0].is_valid

    def markup(self) -> dict:
        """Report whether any page is ``unmarked``, meaning it has candidate article text but no article markup."""
        zones = self._parsed.flatten().field("zone").to_numpy()
        max_zones = np.zeros(len(self._parsed), np.int8)
        np.maximum.at(max_zones, pc.list_parent_indices(self._parsed).to_numpy(), zones)
        return {
            "unmarked": [
                not self._rules.use_markup
                or bool(np.isin(max_zones, [Zone.UNMARKED, Zone.MAIN]).any())
            ]
        }

    def passage_counts(self) -> dict:
        """Return the ``passage`` hashes to aggregate across the host, with their page counts (``pages``) in this group.

        All passages are emitted if the host has an unmarked page; otherwise only template candidates are.
        Per-layout counts use a layout-specific passage hash, and each layout's own hash holds its page count.
        """
        min_share = self._rules.template_share
        counted = self._counted

        def find_candidates(
            passages: PassageIndex, total_pages: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            counts = passages.pages_among(counted)
            is_candidate = (CANDIDATE_MARGIN * counts >= min_share * total_pages) | (
                passages.pages_among(~counted) > 0
            )
            return passages.first_starts[is_candidate], counts[is_candidate]

        layouts, layout_idx, sizes = self._layouts
        starts, counts = find_candidates(
            self._passages, counted.sum() * (len(self._told) == 0)
        )
        by_layout = self._layout_passages
        layout_starts, layout_counts = find_candidates(
            by_layout, sizes[layout_idx][self._page_of[by_layout.first_starts]]
        )
        hashes = [
            self._hashes(starts),
            self._within_layout(self._hashes(layout_starts), layout_starts),
            layouts,
        ]
        return {
            "passage": np.concatenate(hashes),
            "pages": np.concatenate([counts, layout_counts, sizes]),
        }

    def body_balance(self) -> dict:
        """Return template minus other words (``surplus``) in counted bodies per ``layout``; null is the whole host."""
        surplus = dict.fromkeys([None, *self._layouts[0].tolist()], 0)
        for page in compress(self._pages, self._counted):
            for block in page.body:
                surplus[None] += block.words if block.template else -block.words
                surplus[block.layout] += (
                    block.words if block.layout_template else -block.words
                )
        return {
            "layout": pa.array(list(surplus), pa.int64()),
            "surplus": list(surplus.values()),
        }

    def texts(self) -> pa.Table:
        """Return each row's id, URL, main text and number of removed words."""
        if self._is_whole_host:
            template_surplus = pa.table(self.body_balance())
            mirrors = template_surplus.filter(
                pc.greater(template_surplus["surplus"], 0)
            )
        else:
            mirrors = self._told.filter(self._told["mirrored"])
        mirror_layouts = set(mirrors["layout"].to_pylist())
        extracted = zip(
            *(_extract_page_text(page, mirror_layouts) for page in self._pages)
        )
        columns = [
            self._rows["id"],
            self._rows["url"],
            *(pa.array(column).take(self._copy_of) for column in extracted),
        ]
        return pa.table(columns, ["id", "url", "text", "n_removed_words"])

    @cached_property
    def _block_tokens(self) -> pa.ListArray:
        """The tokens of each block, including its tag so that a run of short menu items forms a long passage."""
        blocks = self._parsed.flatten()
        return pc.split_pattern(
            pc.binary_join_element_wise(blocks.field("tag"), blocks.field("text"), " "),
            " ",
        )

    @cached_property
    def _stream(self) -> pa.DictionaryArray:
        return self._block_tokens.flatten().dictionary_encode()

    @cached_property
    def _block_of(self) -> np.ndarray:
        return pc.list_parent_indices(self._block_tokens).to_numpy()

    @cached_property
    def _page_of(self) -> np.ndarray:
        return pc.list_parent_indices(self._parsed).to_numpy()[self._block_of]

    @cached_property
    def _passages(self) -> PassageIndex:
        return PassageIndex(
            self._stream.indices.to_numpy(), self._page_of, self._rules.min_tokens
        )

    @cached_property
    def _layouts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct layouts, each page's layout index, and the number of counted pages per layout."""
        hashes = np.zeros(len(self._parsed), np.int64)
        hashes[pc.list_parent_indices(self._parsed).to_numpy()] = (
            self._parsed.flatten().field("layout").to_numpy()
        )
        layouts, layout_idx = np.unique(hashes, return_inverse=True)
        return (
            layouts,
            layout_idx,
            np.bincount(layout_idx[self._counted], minlength=len(layouts)),
        )

    @cached_property
    def _layout_passages(self) -> PassageIndex:
        """A passage index with disjoint token ids per layout, so passages only match within a layout."""
        layouts, layout_idx, _ = self._layouts
        if len(layouts) == 1:
            return self._passages
        tokens = (
            layout_idx[self._page_of] * len(self._stream.dictionary)
            + self._stream.indices.to_numpy()
        )
        return PassageIndex(tokens, self._page_of, self._rules.min_tokens)

    def _within_layout(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        layouts, layout_idx, _ = self._layouts
        return hashes ^ layouts[layout_idx][self._page_of[starts]]

    def _hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hash the passages that begin at ``starts``. The hashes are consistent across groups."""
        vocabulary = self._stream.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = hash_words(vocabulary).take(self._stream.indices.to_numpy())
        return combine_hashes(
            hashes[offset:].take(starts) for offset in range(self._rules.min_tokens)
        ).view(np.int64)

    def _told_totals(self, hashes: np.ndarray) -> np.ndarray:
        indices = pc.index_in(
            pa.array(hashes), value_set=self._told["passage"].combine_chunks()
        )
        return self._told["total"].take(indices).fill_null(0).to_numpy()

    def _sharing(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's start offset and its page counts across the host and within its layout."""
        starts = np.flatnonzero(
            passage_start_mask(self._page_of, self._rules.min_tokens)
        )

        def count_local_pages(passages: PassageIndex) -> np.ndarray:
            counts = np.zeros(len(self._page_of), np.int64)
            counts[passages.starts] = passages.pages_among(self._counted)[
                passages.numbers
            ]
            return counts[starts]

        if self._is_whole_host:
            return (
                starts,
                count_local_pages(self._passages),
                count_local_pages(self._layout_passages),
            )
        hashes = self._hashes(starts)
        return (
            starts,
            self._told_totals(hashes),
            self._told_totals(self._within_layout(hashes, starts)),
        )

    @cached_property
    def _pages(self) -> list[_Page]:
        rules, (starts, host_counts, layout_counts) = self._rules, self._sharing()
        layouts, layout_idx, sizes = self._layouts
        host_pages = self._rows["host_pages"][0].as_py() or len(self._parsed)
        layout_pages = (sizes if self._is_whole_host else self._told_totals(layouts))[
            layout_idx
        ]
        lengths = pc.list_value_length(self._block_tokens).to_numpy()

        def is_covered(is_shared: np.ndarray) -> np.ndarray:
            token_mask = np.zeros(len(self._block_of), bool)
            token_mask[starts[is_shared, None] + np.arange(rules.min_tokens)] = True
            return (
                np.bincount(self._block_of[token_mask], minlength=len(lengths))
                >= rules.covered_share * lengths
            )

        def get_threshold(total_pages: np.ndarray | int) -> np.ndarray:
            return np.maximum(
                rules.template_pages, np.ceil(rules.template_share * total_pages)
            )

        texts, *markup = self._parsed.flatten().flatten()
        layout_threshold = get_threshold(layout_pages)[self._page_of[starts]]
        shared_masks = (
            host_counts > 1,
            host_counts >= get_threshold(host_pages),
            layout_counts >= layout_threshold,
        )
        columns = (
            np.arange(len(texts)),
            texts,
            *markup,
            lengths - 1,
            *map(is_covered, shared_masks),
        )
        blocks = list(map(_Block, *(np.asarray(column).tolist() for column in columns)))
        return [
            _build_page(blocks[start:end], rules)
            for start, end in pairwise(self._parsed.offsets.to_pylist())
        ]


def _build_page(blocks: list[_Block], rules: BoilerplateRules) -> _Page:
    """Build a page whose body is the marked article, or else the sibling blocks with the most non-template words."""
    main_zones = (
        {max([Zone.UNMARKED, *(block.zone for block in blocks)])}
        if rules.use_markup
        else set(Zone)
    )
    containers = defaultdict(list)
    for block in blocks:
        if block.zone in main_zones:
            containers[
                None if main_zones == {Zone.ARTICLE} else block.container
            ].append(block)

    def score_container(siblings: Sequence[_Block]) -> tuple[int, int]:
        return _words(block for block in siblings if not block.template), _words(
            siblings
        )

    return _Page(
        blocks,
        main_zones,
        set(max(containers.values(), key=score_container, default=())),
    )


def _extract_page_text(page: _Page, mirror_layouts: set[int | None]) -> tuple[str, int]:
    def is_boilerplate(block: _Block) -> bool:
        if block not in page.body:
            return block.repeated
        return (block.template and None not in mirror_layouts) or (
            block.layout_template and block.layout not in mirror_layouts
        )

    content_blocks = [
        block
        for block in page.blocks
        if block.zone in page.main_zones and not is_boilerplate(block)
    ]
    if Zone.ARTICLE not in page.main_zones:
        content_blocks = _infer_article_blocks(page.blocks, content_blocks, page.body)
    return " ".join(block.text for block in content_blocks), _words(
        page.blocks
    ) - _words(content_blocks)


def _infer_article_blocks(
    blocks: Sequence[_Block], content_blocks: list[_Block], body: set[_Block]
) -> list[_Block]:
    """Infer an unmarked page's article as the smallest element that contains both the headline and the body."""
    headlines = sorted(
        (block for block in content_blocks if block.tag in ("h1", "h2")),
        key=lambda block: block.tag,
    )
    if (
        not headlines
        or not body
        or headlines[0].number >= max(block.number for block in body)
    ):
        return content_blocks
    indices = [block.number - blocks[0].number for block in (headlines[0], *body)]
    start, end = min(indices), max(indices) + 1
    depth = min(block.kinship for block in blocks[start + 1 : end])
    while start and blocks[start].kinship >= depth:
        start -= 1
    while end < len(blocks) and blocks[end].kinship >= depth:
        end += 1
    return [
        block
        for block in content_blocks
        if start <= block.number - blocks[0].number < end
    ]


def _words(blocks: Iterable[_Block]) -> int:
    return sum(block.words for block in blocks)
