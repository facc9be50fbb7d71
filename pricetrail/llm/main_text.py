"""Extract the main text of web pages by labelling leaf blocks with a conditional random field (CRF).

Adjacent blocks tend to have the same label, which the linear chain captures: a one-word paragraph
is kept because of its context. The model has a few hundred weights, and pages are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from difflib import SequenceMatcher
from functools import cache
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from pricetrail.llm.batches import text_udf
from pricetrail.llm.chain_crf import ChainCrf
from pricetrail.llm.page_blocks import extract_block_features, extract_leaf_blocks
from pricetrail.llm.page_layouts import generate_synthetic_pages


def extract_main_text(html: Column, model: ChainCrf) -> Column:
    """Extract the article's blocks in page order, one per line, with whitespace collapsed.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are removed.
    A null or empty page gives an empty string, and malformed HTML is parsed on a best-effort basis.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, model) for page in pages.to_pylist()], pa.string()
        )

    return text_udf(lambda: extract, "string")(html)


def extract_page_text(html: str, model: ChainCrf) -> str:
    """Extract the main text of a single in-memory page; see :func:`extract_main_text`."""
    blocks = extract_leaf_blocks(html)
    return "\n".join(
        block.text
        for block in compress(blocks, model.decode(extract_block_features(blocks)))
    )


def fit_extractor(
    labelled_pages: DataFrame,
    html: str = "html",
    target: str = "text",
    sample_size: int = 1000,
    max_page_bytes: int = 256 * 1024,
) -> ChainCrf:
    """Fit an extractor on pages and their ``target`` main text, which has one block per line.

    Samples the ``sample_size`` rows with the lowest hash among those of at most ``max_page_bytes``.
    Rows with a null in either column are skipped.
    """
    pages = labelled_pages.select(html, target).toDF("html", "wanted")
    eligible = pages.where(
        octet_length("html") + octet_length("wanted") <= max_page_bytes
    )
    return train_extractor(
        eligible.orderBy(xxhash64("html", "wanted")).take(sample_size)
    )


@cache
def starter_extractor() -> ChainCrf:
    """Train a model of common site layouts on :func:`page_layouts.generate_synthetic_pages`."""
    return train_extractor(generate_synthetic_pages())


def train_extractor(pages: Iterable[tuple[str, str]]) -> ChainCrf:
    """Train on in-memory (HTML, main text) pairs, aligning blocks with lines to derive labels."""
    features, labels = [], []
    for html, target_text in pages:
        blocks = extract_leaf_blocks(html)
        texts = [block.text for block in blocks]
        matches = SequenceMatcher(
            None, texts, target_text.split("\n"), False
        ).get_matching_blocks()
        matched_indices = {start + i for start, _, size in matches for i in range(size)}
        features.append(extract_block_features(blocks))
        labels.append([i in matched_indices for i in range(len(blocks))])
    return ChainCrf.train(features, labels)
