"""Column expressions that unpack and build MLlib vectors in the JVM, without densifying them."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    map_entries,
    map_from_arrays,
    map_zip_with,
    sequence,
    sort_array,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import StructType

_SPARSE_TYPE = 0


def vector_size(vector: Column) -> Column:
    """Return the length of a vector, including zero entries."""
    vector_struct = unwrap_udt(vector)
    return coalesce(vector_struct["size"], F.size(vector_struct["values"]))


def vector_entries(vector: Column) -> tuple[Column, Column]:
    """Return the stored indices and values of a sparse or dense vector as two arrays."""
    vector_struct = unwrap_udt(vector)
    dense_indices = sequence(lit(0), F.size(vector_struct["values"]) - 1)
    return coalesce(vector_struct["indices"], dense_indices), vector_struct["values"]


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Return the linear interpolation `start + fraction * (end - start)` as a sparse vector."""

    def interpolate_entry(_: Column, start_value: Column, end_value: Column) -> Column:
        start_value = coalesce(start_value, lit(0.0))
        end_value = coalesce(end_value, lit(0.0))
        return start_value + fraction * (end_value - start_value)

    entry_maps = (map_from_arrays(*vector_entries(vector)) for vector in (start, end))
    entries = sort_array(map_entries(map_zip_with(*entry_maps, interpolate_entry)))
    return _build_sparse_vector(vector_size(start), entries["key"], entries["value"])


def _build_sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector through a lossless JSON round trip, as Spark has no function to construct one."""
    vector_struct = struct(
        lit(_SPARSE_TYPE).alias("type"), size.alias("size"), indices.alias("indices")
    )
    record = struct(vector_struct.withField("values", values).alias("vector"))
    return from_json(to_json(record), StructType().add("vector", VectorUDT()))["vector"]
