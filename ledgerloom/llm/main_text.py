"""Classify a page's blocks as main content or boilerplate, based on repetition across pages of the same host.

1. The page's *main region* is the element with the highest rare-word score, where each word is weighted by its inverse
   page frequency. Markup only scales the score, so a class name alone cannot exclude a page's content.
2. Outside the main region, repeated blocks are dropped and unique blocks are kept.
3. Inside it, an article may be a duplicate or quote a common sentence, so only the host's template (blocks on nearly
   all of its pages) is dropped. A region that is mostly template is treated as a duplicated article and kept intact.
4. Reader comments, rotating adverts and the menus of single-page hosts are not repeated. Unique blocks are therefore
   also dropped if their markup suggests boilerplate, unless the same element contains the region's anchor block.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from ledgerloom.llm.html_blocks import IN_MAIN, Block

KEPT = "kept"
REPEATED = "repeated"
MARKED = "marked"

# Score multipliers: boost text inside <article> or <main>, and penalise links and likely boilerplate.
DECLARED_CONTENT_WEIGHT = 4
SUSPECT_BLOCK_WEIGHT = 0.05


class RepetitionStats(NamedTuple):
    """Repetition statistics for one block across the pages of its host."""

    n_words: int
    rare_words: float
    is_repeated: bool
    is_template: bool


def classify_blocks(
    blocks: Sequence[Block], block_stats: Sequence[RepetitionStats]
) -> list[str]:
    """Return ``KEPT`` or a drop reason for each block."""
    anchor_index = _find_anchor_block(blocks, block_stats)
    if anchor_index is None:
        return [REPEATED if stats.is_repeated else MARKED for stats in block_stats]
    main_region = blocks[anchor_index].region
    scope = blocks[anchor_index].declared & IN_MAIN or blocks[anchor_index].declared

    def is_content(block: Block) -> bool:
        return not block.marked or block.marked[0] <= anchor_index < block.marked[1]

    region_stats = [
        stats
        for block, stats in zip(blocks, block_stats)
        if block.region == main_region and is_content(block)
    ]
    template_words, content_words = (
        sum(stats.n_words for stats in region_stats if stats.is_template is flag)
        for flag in (True, False)
    )
    is_duplicate_article = template_words > content_words and bool(
        content_words or scope
    )

    def classify_block(block: Block, stats: RepetitionStats) -> str:
        if block.region == main_region and is_content(block):
            return REPEATED if stats.is_template and not is_duplicate_article else KEPT
        if stats.is_repeated:
            return REPEATED
        return (
            KEPT
            if is_content(block)
            and not block.is_link
            and block.declared & scope == scope
            else MARKED
        )

    return list(map(classify_block, blocks, block_stats))


def _find_anchor_block(
    blocks: Sequence[Block], block_stats: Sequence[RepetitionStats]
) -> int | None:
    """Return the index of the top-scoring block in the top container of the top region. Ties break by page order."""
    scores = {
        index: stats.rare_words
        * (DECLARED_CONTENT_WEIGHT if block.declared else 1)
        * SUSPECT_BLOCK_WEIGHT ** (block.is_link + bool(block.marked))
        for index, (block, stats) in enumerate(zip(blocks, block_stats))
        if not block.is_furniture
    }
    for level in ("region", "container"):
        totals = Counter()
        for index, score in scores.items():
            totals[getattr(blocks[index], level)] += score
        best_element = max(totals, key=totals.get, default=None)
        scores = {
            index: score
            for index, score in scores.items()
            if getattr(blocks[index], level) == best_element
        }
    return max(scores, key=scores.get, default=None)
