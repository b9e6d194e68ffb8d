"""Train the tree model on labelled pages, and use it to extract the main text of each page."""

from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from cardlake.errors import EmptyInputError
from cardlake.llm.extraction.dom import TEXT, Tree
from cardlake.llm.extraction.forest import Forest
from cardlake.llm.extraction.roles import LABEL_ATTRIBUTE
from cardlake.llm.extraction.starter_pages import generate_starter_pages
from cardlake.llm.extraction.tree_model import TreeModel
from cardlake.llm.support.arrays import to_struct_array
from cardlake.llm.support.steps import sanitize_text
from cardlake.llm.support.tasks import apply_text_udf

_EXTRACTION_SCHEMA = (
    "struct<text: string, n_blocks: bigint, n_kept_blocks: bigint, confidence: double>"
)


def train_extractor(
    pages: DataFrame,
    max_pages: int = 300,
    max_page_bytes: int = 256 << 10,
    n_starter_pages: int = 600,
) -> TreeModel:
    """Fit the model on up to `max_pages` labelled `pages`, sampled by hash, plus the synthetic starter pages.

    A page is labelled either manually, with data-content="1" on its main text and "0" on nested boilerplate, or
    automatically if it has exactly one <article>. Unlabelled pages and those above `max_page_bytes` are skipped.
    """
    html = col("html")
    has_label_markup = html.contains("<article") | html.contains(LABEL_ATTRIBUTE)
    eligible_df = pages.filter(
        has_label_markup & (octet_length(html) <= max_page_bytes)
    ).select(html, xxhash64(html).alias("lot"))
    # Sample distinct hashes so that a heavily duplicated page cannot dominate the sample.
    hashes = [
        page_hash
        for (page_hash,) in eligible_df.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(max_pages)
        .collect()
    ]
    sample = (
        eligible_df.filter(col("lot").isin(hashes))
        .groupBy("lot")
        .agg(F.min(sanitize_text("html")))
        .collect()
    )

    trees = [
        Tree(page)
        for page in [
            *(page for _, page in sorted(sample)),
            *generate_starter_pages(n_starter_pages),
        ]
    ]
    labelled_trees = (
        list(compress(trees, Forest(trees).labelled_pages())) if trees else []
    )
    if not labelled_trees:
        raise EmptyInputError("there is no labelled page to train on")
    return TreeModel.fit(Forest(labelled_trees))


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Return each page's page_id, url, text, n_blocks, n_kept_blocks and confidence (the minimum over its blocks).

    `text` contains the blocks whose content marginal exceeds 0.5, in page order and separated by blank lines. Line
    breaks count as whitespace. Null, empty or boilerplate-only html yields an empty string. Each input row yields
    one output row regardless of its id or url, other columns are ignored, and empty input yields empty output.
    """
    extracted = apply_text_udf(
        pages.sparkSession,
        sanitize_text("html"),
        _extract,
        _EXTRACTION_SCHEMA,
        model=model,
    )
    return pages.select("page_id", "url", extracted.alias("extracted")).select(
        "page_id", "url", "extracted.*"
    )


def _extract(pages: pa.Array, model: TreeModel) -> pa.Array:
    trees = [Tree(html) for html in pages.to_pylist()]
    forest = Forest(trees)
    is_text = forest.kind == TEXT
    page_idx = forest.page[is_text]
    marginals = model.content_marginals(forest)[is_text]
    keep_flags = iter((marginals > 0.5).tolist())
    confidence = np.ones(len(trees))
    np.minimum.at(confidence, page_idx, np.maximum(marginals, 1 - marginals))
    return to_struct_array(
        text=pa.array(
            [
                "\n\n".join(compress(tree.texts, islice(keep_flags, len(tree.texts))))
                for tree in trees
            ]
        ),
        n_blocks=np.bincount(page_idx, minlength=len(trees)),
        n_kept_blocks=np.bincount(page_idx[marginals > 0.5], minlength=len(trees)),
        confidence=confidence,
    )
