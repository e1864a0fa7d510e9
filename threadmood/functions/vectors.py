"""Operations on sparse MLlib vectors, implemented as vectorized Arrow UDFs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot_product(vector_col: str, weights: np.ndarray, weight_row_col: str) -> Column:
    """Compute the dot product of a sparse vector and the ``weights`` row at ``weight_row_col``."""

    def multiply(indices, values, weight_rows):
        row_indices = pc.list_parent_indices(values).to_numpy()
        flat_indices = indices.flatten().to_numpy()
        flat_values = values.flatten().to_numpy()
        products = (
            weights[weight_rows.to_numpy()[row_indices], flat_indices] * flat_values
        )
        return pa.array(np.bincount(row_indices, products, len(values)), pa.float64())

    vector = F.unwrap_udt(vector_col)
    return F.arrow_udf(multiply, "double")(
        vector["indices"], vector["values"], weight_row_col
    )


def append_feature(vector_col: str, value_expr: str) -> Column:
    """Append one feature to the end of a sparse vector.

    ``VectorAssembler`` would add column metadata for every term, and with a large vocabulary that
    overhead takes longer than fitting the model.
    """
    vector = F.unwrap_udt(vector_col)
    extended = F.struct(
        vector["type"].alias("type"),
        (vector["size"] + 1).alias("size"),
        F.array_append(vector["indices"], vector["size"]).alias("indices"),
        F.array_append(vector["values"], F.expr(value_expr)).alias("values"),
    )
    # Spark cannot cast a struct to a vector, but an identity UDF can declare a vector return type.
    return F.arrow_udf(lambda batch: batch, VectorUDT())(extended)
