"""Batch clustering of a text table, for when only the final assignments are needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from topictide.encoders import Encoder
from topictide.operators.embedding import vectorize_texts
from topictide.operators.fitting import fit_clusters
from topictide.operators.groups import null_safe_join
from topictide.operators.nearest import assign_clusters, compute_centroids
from topictide.session import materialize
from topictide.settings import TEXT_RULE, FitRule


def cluster_text_table(
    texts: DataFrame,
    order_col: str,
    keys: Sequence[str],
    encoder: Encoder,
    rule: FitRule = TEXT_RULE,
) -> DataFrame:
    """Fit one model per key in order of the unique integer `order_col`, then assign every `text`.

    Returns:
        (order_col, keys, cf_id, n_documents). The last two are null for a text without a valid
        vector.
    """
    embedded = vectorize_texts(texts, encoder)
    vectors = materialize(embedded.select(col(order_col).alias("seq"), *keys, "vector"))
    model = materialize(
        fit_clusters(vectors.filter(col("vector").isNotNull()), keys, rule)
    )
    assigned = assign_clusters(
        vectors, compute_centroids(model, *keys), ["seq"], keys, rule.tie
    )
    members = materialize(assigned.select(col("seq").alias(order_col), *keys, "cf_id"))
    sizes = (
        members.dropna(subset="cf_id")
        .groupBy("cf_id")
        .agg(count("*").alias("n_documents"))
    )
    return null_safe_join(members, sizes, ["cf_id"], "left")
