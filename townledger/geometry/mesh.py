"""Build compact meshes for the browser: snap rings to a grid, deduplicate and simplify borders, and write TopoJSON.

Borders are simplified after deduplication, so adjacent shapes always share the same arc and no gaps appear.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dense_rank,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    map_values,
    pmod,
    posexplode,
    reverse,
    rint,
    signum,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from townledger import schemas
from townledger.columns import safe_divide
from townledger.errors import UnfitInputError
from townledger.execution import materialize_lookup, materialize, new_run_dir
from townledger.geometry.boundaries import (
    ARC_KEY,
    RING_KEY,
    SHAPE_KEY,
    decode_rings,
    parse_geojson_features,
    decode_grid_points,
    signed_ring_area,
)
from townledger.storage import new_version, read_current

GRID_STEPS = 20_000

# In degrees: about 4 km, or half a pixel on the national map.
SIMPLIFY_TOLERANCE = 0.04

_TRANSFORM_COLUMNS = ["scale_x", "scale_y", "translate_x", "translate_y"]

# A mesh's arcs are numbered independently in this many hash buckets, so no task has to sort a whole mesh.
_NUMBERING_PARTITIONS = 256


class Mesh(NamedTuple):
    """Arcs and shapes that follow the schema of the raw boundary tables, so they decode the same way."""

    arcs: DataFrame
    shapes: DataFrame


def _distance_to_segment(
    point: np.ndarray, end: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Compute the scaled distance from each grid point to the segment between the origin and ``end``."""
    dot_product = (point * end * scale**2).sum(axis=0)
    squared_length = (end * end * scale**2).sum(axis=0)
    # Computed on integer grid coordinates before scaling, so equidistant points tie exactly.
    cross_product = np.abs(
        (end[0] * point[1] - end[1] * point[0]) * (scale[0] * scale[1])
    )
    return np.select(
        [dot_product <= 0, dot_product >= squared_length],
        [np.hypot(*(point * scale)), np.hypot(*((point - end) * scale))],
        cross_product / np.sqrt(np.where(squared_length > 0, squared_length, 1)),
    )


def _douglas_peucker(
    points: np.ndarray,
    scales: np.ndarray,
    offsets: np.ndarray,
    tolerance: float,
    forced_splits: np.ndarray,
) -> np.ndarray:
    """Return the sorted indexes of the points to keep. Each iteration processes all pending spans of all arcs."""
    first = offsets[:-1]
    last = offsets[1:] - 1
    arc_idx = np.arange(len(offsets) - 1)
    kept_idx = [first, last]
    depth = 0
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        arc_idx = arc_idx[has_interior]
        n_interior = last - first - 1
        span_starts = np.cumsum(n_interior) - n_interior
        span_idx = np.repeat(np.arange(len(first)), n_interior)
        point_idx = np.arange(len(span_idx)) + (first + 1 - span_starts)[span_idx]
        origin = points[:, first[span_idx]]
        distance = _distance_to_segment(
            points[:, point_idx] - origin,
            points[:, last[span_idx]] - origin,
            scales[:, arc_idx[span_idx]],
        )
        max_distance = np.maximum.reduceat(distance, span_starts)
        farthest_idx = np.minimum.reduceat(
            np.where(distance == max_distance[span_idx], point_idx, offsets[-1]),
            span_starts,
        )
        should_split = max_distance > np.where(
            depth < forced_splits[arc_idx], 0, tolerance
        )
        kept_idx.append(farthest_idx[should_split])
        first = np.concatenate([first[should_split], kept_idx[-1]])
        last = np.concatenate([kept_idx[-1], last[should_split]])
        arc_idx = np.tile(arc_idx[should_split], 2)
        depth += 1
    return np.unique(np.concatenate(kept_idx))


def simplify_arcs(
    arcs: DataFrame,
    tolerance: float = SIMPLIFY_TOLERANCE,
    forced_splits: Column | int = 0,
) -> DataFrame:
    """Simplify each arc's ``deltas`` with Douglas-Peucker, adding ``n_points``, ``n_kept`` and the ``kept`` positions.

    Endpoints are preserved, so adjacent arcs stay connected. The first ``forced_splits`` levels ignore the tolerance,
    which prevents small closed arcs from collapsing.
    """

    @arrow_udf("kept array<int>, deltas array<array<int>>")
    def simplify(
        encoded_arcs: pa.Array,
        x_scales: pa.Array,
        y_scales: pa.Array,
        forced_levels: pa.Array,
    ) -> pa.Array:
        points, offsets = decode_grid_points(encoded_arcs)
        scales = np.stack([x_scales.to_numpy(), y_scales.to_numpy()])
        kept_idx = _douglas_peucker(
            points.astype(float), scales, offsets, tolerance, forced_levels.to_numpy()
        )
        kept_offsets = np.searchsorted(kept_idx, offsets).astype(np.int32)
        deltas = np.diff(points[:, kept_idx], prepend=0)
        deltas[:, kept_offsets[:-1]] = points[:, offsets[:-1]]
        delta_pairs = pa.ListArray.from_arrays(
            np.arange(len(kept_idx) + 1) * 2, pa.array(deltas.T.ravel(), pa.int32())
        )
        positions = pa.array(
            kept_idx - np.repeat(offsets[:-1], np.diff(kept_offsets)), pa.int32()
        )
        field_arrays = [
            pa.ListArray.from_arrays(kept_offsets, values)
            for values in (positions, delta_pairs)
        ]
        return pa.StructArray.from_arrays(field_arrays, ["kept", "deltas"])

    return arcs.withColumn(
        "thin", simplify("deltas", "scale_x", "scale_y", lit(forced_splits))
    ).select(
        *ARC_KEY,
        size("deltas").alias("n_points"),
        size("thin.kept").alias("n_kept"),
        "thin.kept",
        "thin.deltas",
        *_TRANSFORM_COLUMNS,
    )


def simplify_boundary_arcs(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Simplify the boundary arcs with a 0.04 degree tolerance, store them, and return each arc's kept positions."""
    simplified = simplify_arcs(
        spark.read.schema(schemas.BOUNDARY_ARCS_SCHEMA).parquet(
            f"{data_dir}/boundary_arcs.parquet"
        )
    )

    table_path = f"{warehouse or new_run_dir(spark)}/boundaries/simplified_arcs"
    with new_version(simplified, table_path) as version_dir:
        simplified.write.parquet(version_dir)
    return read_current(spark, table_path).select(
        *ARC_KEY, "n_points", "n_kept", "kept"
    )


def _snap_to_grid(rings: DataFrame, steps: int) -> DataFrame:
    """Quantize each ring to a cycle of grid ``cells``, encoded as ``x * steps + y``, without consecutive duplicates."""

    def to_cell_id(lon: Column, lat: Column) -> Column:
        x = rint((lon - col("translate_x")) / col("scale_x")).cast("bigint")
        y = rint((lat - col("translate_y")) / col("scale_y")).cast("bigint")
        return x * steps + y

    raw_cells = col("visited")
    deduped = col("moves")
    return (
        rings.withColumn("visited", zip_with("lon", "lat", to_cell_id))
        .withColumn(
            "moves",
            F.filter(
                raw_cells, lambda cell, i: cell != raw_cells[(i + 1) % size(raw_cells)]
            ),
        )
        .select(
            *RING_KEY,
            when(size(deduped) > 0, deduped)
            .otherwise(F.slice(raw_cells, 1, 1))
            .alias("cells"),
        )
    )


def _cut_at_junctions(snapped: DataFrame) -> DataFrame:
    """Split rings into segments at junctions: cells that occur with more than one distinct pair of neighbors.

    Each segment's ``path`` is normalized to the direction that sorts first, so adjacent shapes produce the same path.
    """
    cells = col("cells")
    cuts = col("cuts")
    segment = col("piece")

    def with_neighbors(cell: Column, i: Column) -> Column:
        prev_cell = cells[pmod(i - 1, size(cells))]
        next_cell = cells[(i + 1) % size(cells)]
        neighbors = struct(least(prev_cell, next_cell), greatest(prev_cell, next_cell))
        return struct(cell.alias("cell"), i.alias("at"), neighbors.alias("between"))

    cell_window = Window.partitionBy("mesh_id", "cell")
    junctions = (
        snapped.select(*RING_KEY, inline(F.transform(cells, with_neighbors)))
        .withColumn(
            "is_junction",
            F.min("between").over(cell_window) != F.max("between").over(cell_window),
        )
        .filter(col("is_junction"))
        .groupBy(RING_KEY)
        .agg(sort_array(collect_list("at")).alias("junctions"))
    )

    def slice_segment(cut: Column, i: Column) -> Column:
        next_cut = coalesce(get(cuts, i + 1), cuts[0] + size(cells))
        return F.slice("two_laps", cut + 1, next_cut - cut + 1)

    # A ring without junctions starts at its lowest cell ID, so an enclave and its enclosing hole share one arc.
    default_cuts = array(array_position(cells, array_min(cells)).cast("int") - 1)
    return (
        snapped.join(junctions, RING_KEY, "left")
        .withColumns(
            {
                "cuts": coalesce("junctions", default_cuts),
                "two_laps": concat(cells, cells),
            }
        )
        .select(
            *RING_KEY,
            "cuts",
            posexplode(F.transform(cuts, slice_segment)).alias("position", "piece"),
        )
        .select(
            *RING_KEY,
            "position",
            size(cuts).alias("ring_arcs"),
            least(segment, reverse(segment)).alias("path"),
            (reverse(segment) < segment).alias("is_reversed"),
        )
    )


def _assign_arc_numbers(arc_refs: DataFrame) -> DataFrame:
    """Assign a dense, zero-based ``arc_no`` to each distinct path within a mesh."""
    bucket_key = ["mesh_id", "part"]
    ranked = materialize(
        arc_refs.withColumn(
            "part", pmod(F.hash("path"), lit(_NUMBERING_PARTITIONS))
        ).withColumn(
            "rank", dense_rank().over(Window.partitionBy(*bucket_key).orderBy("path"))
        )
    )
    running_total = F.sum("n").over(Window.partitionBy("mesh_id").orderBy("part"))
    offsets = (
        ranked.groupBy(bucket_key)
        .agg(F.max("rank").alias("n"))
        .select(*bucket_key, (running_total - col("n")).alias("before"))
    )
    arc_no = (col("before") + col("rank") - 1).cast("int")
    return ranked.join(offsets, bucket_key).select(
        *arc_refs.columns, arc_no.alias("arc_no")
    )


def build_mesh(
    rings: DataFrame, steps: int = GRID_STEPS, tolerance: float = SIMPLIFY_TOLERANCE
) -> Mesh:
    """Build a mesh from rings with arrays ``lon, lat``, keeping every ring and its direction. Scans ``rings`` twice."""
    west = F.min(array_min("lon"))
    south = F.min(array_min("lat"))
    width = F.max(array_max("lon")) - west
    height = F.max(array_max("lat")) - south
    transforms = materialize_lookup(
        rings.groupBy("mesh_id").agg(
            when(width > 0, width / (steps - 1)).otherwise(1.0).alias("scale_x"),
            when(height > 0, height / (steps - 1)).otherwise(1.0).alias("scale_y"),
            west.alias("translate_x"),
            south.alias("translate_y"),
        )
    )
    snapped = materialize(_snap_to_grid(rings.join(transforms, "mesh_id"), steps))
    arc_refs = materialize(_assign_arc_numbers(_cut_at_junctions(snapped)))

    def delta_encode(cell: Column, i: Column) -> Column:
        prev_cell = zeroifnull(get("path", i - 1))
        return array(
            floor(cell / steps) - floor(prev_cell / steps),
            cell % steps - prev_cell % steps,
        )

    paths = (
        arc_refs.groupBy(*ARC_KEY, "path")
        .agg(F.min("ring_arcs").alias("ring_arcs"))
        .withColumn(
            "deltas", F.transform("path", delta_encode).cast("array<array<int>>")
        )
        .join(transforms, "mesh_id")
    )
    # A ring of one or two arcs needs points between its junctions, or it collapses to zero area.
    arcs = simplify_arcs(
        paths, tolerance, forced_splits=greatest(3 - col("ring_arcs"), lit(0))
    )

    index = when(col("is_reversed"), -col("arc_no") - 1).otherwise(col("arc_no"))
    is_polygon = size("polygons") == 1
    shapes = (
        arc_refs.select(*RING_KEY, "position", index.alias("index"))
        .repartition(*SHAPE_KEY)
        .groupBy(RING_KEY)
        .agg(
            sort_array(collect_list(struct("position", "index")))["index"].alias("ring")
        )
        .groupBy(*SHAPE_KEY, "polygon_no")
        .agg(
            sort_array(collect_list(struct("ring_no", "ring")))["ring"].alias("polygon")
        )
        .groupBy(SHAPE_KEY)
        .agg(
            sort_array(collect_list(struct("polygon_no", "polygon")))["polygon"].alias(
                "polygons"
            )
        )
        .select(
            *SHAPE_KEY,
            when(is_polygon, "Polygon").otherwise("MultiPolygon").alias("shape_type"),
            when(is_polygon, to_json(col("polygons")[0]))
            .otherwise(to_json("polygons"))
            .alias("arcs"),
        )
    )
    return Mesh(arcs.drop("kept"), shapes)


def build_boundary_mesh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild all rings into compact meshes, publish each as a TopoJSON document, and return the stored arcs.

    The arcs and shapes are also written as tables for downstream jobs.
    """
    shapes = spark.read.schema(schemas.BOUNDARY_SHAPES_SCHEMA).parquet(
        f"{data_dir}/boundary_shapes.parquet"
    )
    arcs = spark.read.schema(schemas.BOUNDARY_ARCS_SCHEMA).parquet(
        f"{data_dir}/boundary_arcs.parquet"
    )

    mesh = build_mesh(materialize(decode_rings(shapes, arcs)))

    base_dir = f"{warehouse or new_run_dir(spark)}/boundaries"
    for name, df in mesh._asdict().items():
        with new_version(df, f"{base_dir}/mesh_{name}") as version_dir:
            df.write.json(version_dir)
    stored_mesh = Mesh(
        *(
            read_current(spark, f"{base_dir}/mesh_{name}", format="json")
            for name in Mesh._fields
        )
    )

    with new_version(stored_mesh.arcs, f"{base_dir}/topojson") as version_dir:
        write_topojson(stored_mesh, f"{version_dir}/meshes")
    return stored_mesh.arcs


def mesh_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shape before and after simplification: vertex count, area, and collapsed or inverted rings."""
    shapes = spark.read.schema(schemas.BOUNDARY_SHAPES_SCHEMA).parquet(
        f"{data_dir}/boundary_shapes.parquet"
    )
    arcs = spark.read.schema(schemas.BOUNDARY_ARCS_SCHEMA).parquet(
        f"{data_dir}/boundary_arcs.parquet"
    )

    rings = materialize(decode_rings(shapes, arcs))
    mesh = build_mesh(rings)

    n_vertices = size("lon")
    area = signed_ring_area(col("lon"), col("lat"))
    original = rings.select(
        *RING_KEY, n_vertices.alias("n_before"), area.alias("area_before")
    )
    rebuilt = decode_rings(mesh.shapes, mesh.arcs).select(
        *RING_KEY, n_vertices.alias("n_after"), area.alias("area_after")
    )
    area_before = col("area_before")
    area_after = col("area_after")
    return (
        original.join(rebuilt, RING_KEY, "left")
        .groupBy(SHAPE_KEY)
        .agg(
            count("*").alias("n_rings"),
            count_if((area_before != 0) & (zeroifnull(area_after) == 0)).alias(
                "rings_collapsed"
            ),
            count_if(signum(area_before) * signum(area_after) < 0).alias(
                "rings_inverted"
            ),
            F.sum("n_before").alias("vertices_before"),
            F.sum("n_after").alias("vertices_after"),
            F.abs(F.sum(area_before)).alias("area_before"),
            F.abs(F.sum(area_after)).alias("area_after"),
        )
        .withColumn("area_ratio", safe_divide(area_after, area_before))
    )


def write_topojson(mesh: Mesh, folder: str) -> None:
    """Write each mesh line by line as one document under ``<folder>/mesh_id=<id>/``. ``folder`` must not exist yet."""
    transform = struct(
        array("scale_x", "scale_y").alias("scale"),
        array("translate_x", "translate_y").alias("translate"),
    )
    properties = to_json(struct(col("cod_ibge").alias("id")))
    geometry = format_string(
        '{"type":"%s","arcs":%s,"properties":%s}', "shape_type", "arcs", properties
    )

    # A document has five sections. Sections 0, 2 and 4 are the JSON envelope around the arcs (1) and the shapes (3).
    envelope = array(
        format_string('{"type":"Topology","transform":%s,"arcs":[', to_json(transform)),
        lit('],"objects":{"data":{"type":"GeometryCollection","geometries":['),
        lit("]}}}"),
    )
    lines = (
        mesh.arcs.filter(col("arc_no") == 0)
        .select("mesh_id", posexplode(envelope).alias("position", "text"))
        .select("mesh_id", (2 * col("position")).alias("section"), "position", "text")
        .union(mesh.arcs.select("mesh_id", lit(1), "arc_no", to_json("deltas")))
        .union(mesh.shapes.select("mesh_id", lit(3), lit(0), geometry))
    )
    sort_cols = ["section", "position", "text"]
    needs_comma = lag("section").over(
        Window.partitionBy("mesh_id").orderBy(*sort_cols)
    ) == col("section")
    (
        lines.withColumn("value", concat(when(needs_comma, ",").otherwise(""), "text"))
        .sortWithinPartitions("mesh_id", *sort_cols)
        .select("mesh_id", "value")
        .write.partitionBy("mesh_id")
        .text(folder)
    )


def read_topojson(spark: SparkSession, path: str) -> Mesh:
    """Read quantized TopoJSON as raw boundary tables. Files outside a ``mesh_id`` partition use their path's hash."""
    topojson_schema = (
        "mesh_id bigint, transform struct<scale: array<double>, translate: array<double>>,"
        " arcs array<array<array<int>>>, objects"
        " map<string, struct<geometries: array<struct<type: string, arcs: string, properties: struct<id: string>>>>>"
    )
    documents = (
        spark.read.schema(topojson_schema)
        .json(path, multiLine=True, mode="FAILFAST")
        .withColumn("mesh_id", coalesce("mesh_id", xxhash64("_metadata.file_path")))
    )
    transform = concat("transform.scale", "transform.translate")
    arcs = documents.select(
        "mesh_id",
        posexplode("arcs").alias("arc_no", "deltas"),
        *(
            transform[position].alias(name)
            for position, name in enumerate(_TRANSFORM_COLUMNS)
        ),
    )
    geometries = flatten(array_compact(map_values("objects")["geometries"]))
    shapes = documents.select("mesh_id", inline(geometries)).select(
        "mesh_id",
        col("properties.id").alias("cod_ibge"),
        col("type").alias("shape_type"),
        "arcs",
    )
    return Mesh(arcs, shapes)


def convert_geojson(
    spark: SparkSession, path: str, folder: str, code_property: str = "codarea"
) -> DataFrame:
    """Convert each GeoJSON file under ``path`` to compact TopoJSON in a new ``folder``; return the rejected records."""
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("file_id", xxhash64("path"))
    )
    features = materialize(parse_geojson_features(files, code_property))

    # A municipality may span several features, so their polygons are combined into one shape.
    rings = materialize(
        features.filter(col("problem").isNull())
        .groupBy(col("file_id").alias("mesh_id"), "cod_ibge")
        .agg(
            flatten(
                sort_array(collect_list(struct("feature_no", "polygons")))["polygons"]
            ).alias("polygons")
        )
        .select(*SHAPE_KEY, posexplode("polygons").alias("polygon_no", "rings"))
        .select(*SHAPE_KEY, "polygon_no", posexplode("rings").alias("ring_no", "ring"))
        .withColumn("lon", F.transform("ring", lambda position: position[0]))
        .withColumn("lat", F.transform("ring", lambda position: position[1]))
        .drop("ring")
    )
    if rings.isEmpty():
        raise UnfitInputError(
            f"no feature under {path} has a usable boundary and the property {code_property}"
        )
    write_topojson(build_mesh(rings), folder)

    rejected = features.filter(col("problem").isNotNull()).join(
        files.select("file_id", "path"), "file_id"
    )
    return rejected.select("path", "feature_no", "cod_ibge", "problem")
