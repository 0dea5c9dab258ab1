"""Project document vectors to two dimensions for plotting clusters."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from topictide.functions.vectors import dot, vector_mean

_DECIMALS = 8


def project_documents(documents: DataFrame) -> DataFrame:
    """Add `x` and `y` by projecting each centred `vector` onto the top two principal components.

    Only the covariance matrix is collected. Each axis is oriented so that its largest-magnitude
    loading is positive, which makes reruns deterministic. A single document maps to the origin.
    """
    vector = col("vector").cast("array<double>")
    if documents.count() < 2:
        return documents.withColumns({"x": lit(0.0), "y": lit(0.0)})
    mean = np.array(documents.agg(vector_mean(vector)).first()[0])
    points = documents.select(array_to_vector(vector).alias("point"))
    axes = PCA(k=2, inputCol="point").fit(points).pc.toArray().T

    def project_onto(axis: np.ndarray) -> Column:
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        return F.round(dot(vector, lit(axis)) - float(mean @ axis), _DECIMALS)

    return documents.withColumns(dict(zip("xy", map(project_onto, axes))))
