"""DataFrame helpers shared by the corpus operators.

Most operators compute their results on narrow rows and then join them back to the documents, so
the text is shuffled at most once.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Sequence
from functools import wraps
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from clerkwork.llm.batches import Batches, rows_to_batches
from clerkwork.operators.components import EDGES_PER_CONTRACTION, connected_components
from clerkwork.operators.scratch import materialize, materialize_with_count

MAX_BROADCAST_SETTING = "spark.clerkwork.llm.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 16 << 20

Operator = Callable[..., DataFrame]


def preserve_extra_columns(*input_cols: str) -> Callable[[Operator], Operator]:
    """Decorate an operator so that columns other than ``input_cols`` pass through unchanged.

    Extra columns get temporary names while the operator runs, to avoid collisions. An extra column
    with the same name as an output column is replaced.
    """

    def decorator(operator: Operator) -> Operator:
        @wraps(operator)
        def wrapper(frame: DataFrame, *args, **kwargs) -> DataFrame:
            names = frame.columns
            internal_names = [
                name if name in input_cols else f"_other_{n}"
                for n, name in enumerate(names)
            ]
            result = operator(frame.toDF(*internal_names), *args, **kwargs)
            added_cols = [name for name in result.columns if name not in internal_names]
            restored_cols = (
                F.col(a).alias(b)
                for a, b in zip(internal_names, names)
                if b.lower() not in added_cols
            )
            return result.select(*restored_cols, *added_cols)

        return wrapper

    return decorator


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def materialize_for_join(frame: DataFrame) -> DataFrame:
    """Materialize a join input and broadcast it if its measured size is within the limit.

    Larger inputs are shuffled. Spark can split skewed keys when joining against a materialized
    table, but not against a freshly aggregated one.
    """
    return broadcast_if_fits(materialize(frame))


def broadcast_if_fits(materialized: DataFrame) -> DataFrame:
    row_bytes = sum(
        _size(F.col(field.name), field.dataType) for field in materialized.schema
    )
    (total_bytes,) = materialized.agg(F.sum(row_bytes)).first()
    limit = int(
        materialized.sparkSession.conf.get(
            MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES)
        )
    )
    return F.broadcast(materialized) if (total_bytes or 0) <= limit else materialized


def _size(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    payload_bytes = F.lit(0).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _size(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value, payload_bytes, lambda acc, x: acc + _size(x, data_type.elementType)
        )
    return 8 + F.zeroifnull(payload_bytes)


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Select doc_id, text_hash and text. The hash distinguishes rows with duplicate or null ids."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )


def join_to_documents(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join results to the documents on the (doc_id, text_hash) key from ``with_text_hash``."""
    lookup = materialize_for_join(
        results.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    )
    hashed = docs.withColumn("_own_hash", F.xxhash64("text"))
    joined = hashed.join(lookup, F.expr("doc_id <=> _id AND _own_hash = _hash"), how)
    return joined.drop("_id", "_hash", "_own_hash")


def by_key(frame: DataFrame, *keys: str, order: Sequence[str] = ()) -> DataFrame:
    """Repartition by ``keys`` and sort within partitions, as ``runs`` requires.

    The partition count is explicit because the work is not proportional to the data size.
    """
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(num_partitions, *keys).sortWithinPartitions(*keys, *order)


def map_rows(
    frame: DataFrame, function: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return frame.mapInArrow(
        lambda batches: rows_to_batches(function(batches), arrow_schema), schema
    )


def explode_range(count: Column | str, name: str) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``."""
    count = F.col(count) if isinstance(count, str) else count
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias(name)


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``: the smallest ``node`` in each row's connected component."""
    edges, edge_count = materialize_with_count(edges)
    components = connected_components(
        edges.coalesce(max(1, ceil(edge_count / EDGES_PER_CONTRACTION)))
    )
    joined = nodes.join(broadcast_if_fits(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def with_component_id(nodes: DataFrame, edges: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id``: the smallest ``id_col`` value in each row's connected component."""
    assigned = with_component(nodes, edges)
    min_id = F.min(id_col).alias("name")
    size = F.count("*").alias("n")
    component_ids = assigned.groupBy("component").agg(min_id, size)
    joined = assigned.join(
        materialize_for_join(component_ids.where("n > 1").drop("n")),
        "component",
        "left",
    )
    return joined.select(
        *nodes.columns, F.coalesce("name", id_col).alias("component_id")
    )
