"""Integer codes for vertex ids, which are cheaper to compare and shuffle than strings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyloom.operators.graph.model import ENDPOINT_COLUMNS, Graph
from tallyloom.operators.relational import count_by

# Hashes exclude the sign bit, so negative codes stay reserved.
CODE_BITS = 63
MIN_CODE = -(2**63)


def _hash_vertex_id(name: str) -> Column:
    return shiftrightunsigned(xxhash64(col(name).cast("string")), 64 - CODE_BITS)


@dataclass(frozen=True)
class VertexEncoder:
    """Maps each vertex id to a unique integer code without a join.

    The code is a hash of the id. The few ids with hash collisions, about ten in ten billion,
    are assigned negative codes in ``exceptions``.
    """

    exceptions: Mapping[Any, int]

    @classmethod
    def of(cls, vertices: DataFrame) -> VertexEncoder:
        """Build an encoder, checking all vertex ids for hash collisions."""
        hashed_ids = vertices.select("id", _hash_vertex_id("id").alias("code"))
        collisions = count_by(hashed_ids, ["code"]).filter(col("count") > 1)
        if collisions.isEmpty():
            return cls({})
        colliding_rows = hashed_ids.join(collisions, "code", "left_semi").collect()
        return cls(
            {row["id"]: -index for index, row in enumerate(colliding_rows, start=1)}
        )

    def code(self, name: str) -> Column:
        """Encode the vertex id in the column ``name``."""
        if not self.exceptions:
            return _hash_vertex_id(name)
        overrides = create_map(
            *(lit(item) for entry in self.exceptions.items() for item in entry)
        )
        return when(col(name).isin(*self.exceptions), overrides[col(name)]).otherwise(
            _hash_vertex_id(name)
        )


class CodedGraph(Graph):
    """A graph with encoded ids and no properties. Each vertex keeps its original id as ``name``."""

    @classmethod
    def of(cls, graph: Graph) -> CodedGraph:
        """Encode a graph. An already encoded graph is returned as is, so algorithms can share it."""
        if isinstance(graph, cls):
            return graph
        encoder = VertexEncoder.of(graph.vertices)
        vertices = graph.vertices.select(encoder.code("id"), "id").toDF("id", "name")
        edges = (
            graph.without_loose_edges()
            .edges.select(*map(encoder.code, ENDPOINT_COLUMNS))
            .toDF(*ENDPOINT_COLUMNS)
        )
        return cls(vertices, edges, closed=True)

    def with_lowest(self, code: int) -> CodedGraph:
        """Return a copy of the graph with the vertex ``code`` remapped to ``MIN_CODE``."""

        def remap_columns(*names: str) -> dict[str, Column]:
            return {
                name: when(col(name) == code, MIN_CODE).otherwise(col(name))
                for name in names
            }

        vertices = self.vertices.withColumns(remap_columns("id"))
        return CodedGraph(
            vertices,
            self.edges.withColumns(remap_columns(*ENDPOINT_COLUMNS)),
            closed=True,
        )
