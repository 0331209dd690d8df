"""Main-text extraction from web pages by two-pass block classification (Pomikálek, 2011).

A Python UDF segments each page into blocks. Both passes are Spark expressions over the page's
array of blocks, so no shuffle is needed:

1. Label each block good, bad, near-good or short by length, stop-word density and link density.
2. Reclassify near-good and short blocks from the nearest good or bad block on either side.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from keelwatch.llm.arrays import slice_by_size, to_strings, get_text_sizes
from keelwatch.llm.frames import eval_once, limit_arrow_batches, unique_column_name
from keelwatch.llm.html_blocks import ARTICLE, FURNITURE, UNMARKED, extract_blocks

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it
    its more not of on or she so that the their there they this to was we were when which who will
    with would you
    als am auch auf aus bei das dem den der des die ein eine einer er es für hat im ist mit nach
    nicht sich sie sind und von war werden wie wird zu
    au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui
    se son sont sur un une à
    al como con del el este las lo los más no o para pero por su sus una y
    """.split())

_GOOD = "G"
_BAD = "B"
_NEAR_GOOD = "N"
_SHORT = "S"
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        [
            ("text", pa.string()),
            ("link_chars", pa.int32()),
            ("zone", pa.string()),
            ("heading", pa.bool_()),
        ]
    )
)


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters; densities are fractions from 0 to 1."""

    short_below: int = 70
    good_from: int = 200
    min_stop_density: float = 0.1
    good_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_article_link_density: float = 0.66
    # A marked-up article is treated as a teaser unless it exceeds this fraction of the unmarked text.
    min_article_ratio: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add `text`, the good blocks of `html` joined by line breaks, and `n_chars`, its length.

    Classification also uses the markup. Blocks in menus, headers, footers, sidebars, notices,
    adverts, forms and reader comments are bad. If a page marks up its article, only the article's
    blocks are classified, low stop-word density makes a block near-good rather than bad, and the
    article boundaries count as good neighbours. On other pages the boundaries count as bad, and
    near-good blocks are promoted to good if there are no good blocks.

    Existing columns with these names are overwritten. Null or empty html, or a page without good
    blocks, produces an empty text. Each page is processed whole and independently, so ids may be
    null or duplicated. Empty input returns no rows.
    """

    @F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def parse_blocks(html: pa.Array) -> pa.Array:
        chunks = [
            pa.array(map(extract_blocks, to_strings(html[rows])), _BLOCKS_TYPE)
            for rows in slice_by_size(get_text_sizes(html))
        ]
        return pa.chunked_array(chunks, _BLOCKS_TYPE).combine_chunks()

    limit_arrow_batches(pages.sparkSession)
    blocks_col = unique_column_name(pages, "blocks")
    return (
        pages.withColumn(blocks_col, parse_blocks.asNondeterministic()("html"))
        .withColumn("text", _select_main_text(F.col(blocks_col), rules))
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop(blocks_col)
    )


def _select_main_text(blocks: Column, rules: BlockRules) -> Column:
    def join_good_blocks(candidates: Column, boundary_label: str) -> Column:
        first_pass = F.array_join(
            F.transform(candidates, lambda block: _classify_block(block, rules)), ""
        )
        second_pass = eval_once(
            first_pass, lambda labels: _reclassify_by_context(labels, boundary_label)
        )
        labels = F.regexp_extract_all(second_pass, F.lit("."), 0)
        good_texts = F.zip_with(
            candidates,
            labels,
            lambda block, label: F.when(label == _GOOD, block["text"]),
        )
        return F.array_join(good_texts, "\n")

    def is_in_article(block: Column) -> Column:
        return block["zone"] == ARTICLE

    def count_prose_bytes(zone: str) -> Column:
        prose_blocks = F.filter(
            blocks,
            lambda block: (block["zone"] == zone)
            & ~_has_high_link_density(block, rules),
        )
        return F.octet_length(F.concat_ws("", prose_blocks["text"]))

    has_article = count_prose_bytes(
        ARTICLE
    ) > rules.min_article_ratio * count_prose_bytes(UNMARKED)
    article_text = eval_once(
        F.filter(blocks, is_in_article),
        lambda candidates: join_good_blocks(candidates, _GOOD),
    )
    return F.when(has_article, article_text).otherwise(join_good_blocks(blocks, _BAD))


def _has_high_link_density(block: Column, rules: BlockRules) -> Column:
    threshold = F.when(block["zone"] == ARTICLE, rules.max_article_link_density)
    return block["link_chars"] > threshold.otherwise(rules.max_link_density) * F.length(
        block["text"]
    )


def _classify_block(block: Column, rules: BlockRules) -> Column:
    """First pass: label a block independently of its neighbours."""
    length = F.length(block["text"])

    def get_stop_density(words: Column) -> Column:
        stop_words = F.filter(words, lambda word: word.isin(sorted(rules.stop_words)))
        return F.size(stop_words) / F.size(words)

    def classify_by_density(density: Column) -> Column:
        return (
            F.when(
                (density >= rules.good_stop_density) & (length >= rules.good_from),
                _GOOD,
            )
            .when(
                (density >= rules.min_stop_density) | (block["zone"] == ARTICLE),
                _NEAR_GOOD,
            )
            .otherwise(_BAD)
        )

    return (
        F.when(
            (block["zone"] == FURNITURE) | _has_high_link_density(block, rules), _BAD
        )
        .when(block["heading"], _NEAR_GOOD)
        .when(length < rules.short_below, _SHORT)
        .otherwise(
            eval_once(
                eval_once(F.split(F.lower(block["text"]), " "), get_stop_density),
                classify_by_density,
            )
        )
    )


def _reclassify_by_context(labels: Column, boundary_label: str) -> Column:
    """Second pass: relabel each run of near-good and short blocks from its neighbouring labels.

    A run between two good blocks is good, and a run between two bad blocks is bad. Otherwise it is
    good from the good side up to its farthest near-good block.
    """

    def resolve_runs(runs: Column) -> Column:
        def resolve_run(run: Column, idx: Column) -> Column:
            prev_label, next_label = (
                F.coalesce(F.get(runs, idx + offset), F.lit(boundary_label))
                for offset in (-1, 1)
            )
            run_length = F.length(run)
            from_bad_side = F.when(prev_label == _BAD, run).otherwise(F.reverse(run))
            num_bad = F.length(F.substring_index(from_bad_side, _NEAR_GOOD, 1))
            num_leading = F.when(prev_label == _BAD, num_bad).otherwise(
                run_length - num_bad
            )
            inherited_labels = F.concat(
                F.repeat(prev_label, num_leading),
                F.repeat(next_label, run_length - num_leading),
            )
            return F.when(run.isin(_GOOD, _BAD), run).otherwise(inherited_labels)

        return F.array_join(F.transform(runs, resolve_run), "")

    promoted_labels = F.translate(labels, _NEAR_GOOD, _GOOD)
    effective_labels = F.when(labels.contains(_GOOD), labels).otherwise(promoted_labels)
    run_pattern = f"[{_GOOD}{_BAD}]|[{_NEAR_GOOD}{_SHORT}]+"
    return eval_once(
        F.regexp_extract_all(effective_labels, F.lit(run_pattern), 0), resolve_runs
    )
