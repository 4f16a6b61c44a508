"""Decode municipal boundaries from shared arcs or GeoJSON into rings, compute their areas and fix their winding order.

Data is partitioned by arc or by shape, never by mesh, so a very large mesh does not cause skew. Longitudes and
latitudes are in degrees.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    arrow_udf,
    atan2,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    count_if,
    element_at,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    log,
    posexplode,
    posexplode_outer,
    radians,
    reverse,
    rint,
    sin,
    size,
    sort_array,
    struct,
    tan,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)

from townledger import schemas
from townledger.execution import materialize, new_run_dir, get_shuffle_partitions
from townledger.storage import new_version, read_current

SHAPE_KEY = ["mesh_id", "cod_ibge"]
RING_KEY = [*SHAPE_KEY, "polygon_no", "ring_no"]
ARC_KEY = ["mesh_id", "arc_no"]

SPHERE_AREA = 4 * math.pi

# In steradians. No municipality is this large, so a shape that reaches this area has inverted winding.
INVERTED_AREA_THRESHOLD = 0.01

# About the area of a sheet of paper. Smaller areas are rounding error, whose sign must not determine ring orientation.
_AREA_EPSILON = 1e-15

# An arc's grid points are cast to the narrowest of these types that fits them, to reduce shuffle size.
_GRID_TYPES = ["smallint", "int", "bigint"]

# Features and coordinates are first parsed as JSON strings, so one malformed feature does not fail the whole file.
_FEATURE_COLLECTION_SCHEMA = "struct<type: string, features: array<string>>"
_FEATURE_SCHEMA = (
    "properties map<string, string>, geometry struct<type: string, coordinates: string>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _nested_int_array_pattern(depth: int) -> str:
    """Build a regex for JSON integer arrays nested ``depth`` levels deep. Spark's JSON parser is too permissive."""
    pattern = r"-?(?:0|[1-9][0-9]{0,9})\s*+"
    for _ in range(depth):
        pattern = rf"\[\s*+(?:{pattern}(?:,\s*+{pattern})*+)?\]\s*+"
    return rf"\A\s*+{pattern}\z"


def _parse_polygons() -> Column:
    """Parse a shape's arc indexes, nested by polygon and ring; null for an unsupported type or malformed JSON."""
    shape_type = col("shape_type")
    arcs_json = col("arcs")
    is_polygon = (shape_type == "Polygon") & arcs_json.rlike(
        _nested_int_array_pattern(2)
    )
    is_multipolygon = (shape_type == "MultiPolygon") & arcs_json.rlike(
        _nested_int_array_pattern(3)
    )
    polygons_json = when(is_polygon, concat(lit("["), arcs_json, lit("]"))).when(
        is_multipolygon, arcs_json
    )
    return from_json(polygons_json, "array<array<array<bigint>>>")


def explode_arc_refs(shapes: DataFrame) -> DataFrame:
    """Return one row per arc of each ring, with its ``position``. A negative index ``i`` is arc ``-i-1`` reversed."""
    index = col("index")
    return (
        shapes.select(
            *SHAPE_KEY, posexplode(_parse_polygons()).alias("polygon_no", "rings")
        )
        .select(
            *SHAPE_KEY, "polygon_no", posexplode("rings").alias("ring_no", "indexes")
        )
        .select(*RING_KEY, posexplode("indexes").alias("position", "index"))
        .select(
            *RING_KEY,
            "position",
            greatest(index, -index - 1).alias("arc_no"),
            (index < 0).alias("is_reversed"),
        )
    )


def find_undecodable_shapes(shapes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return the shapes that cannot be decoded, with the reason in ``problem``. Does not read any coordinates."""
    is_supported = col("shape_type").isin("Polygon", "MultiPolygon")
    problem = when(is_supported, "unreadable_arcs").otherwise("unsupported_type")
    unreadable = shapes.filter(_parse_polygons().isNull()).select(
        *SHAPE_KEY, problem.alias("problem")
    )
    dangling_refs = (
        explode_arc_refs(shapes)
        .join(arcs, ARC_KEY, "left_anti")
        .select(*SHAPE_KEY, lit("missing_arc").alias("problem"))
    )
    return unreadable.unionByName(dangling_refs.distinct())


def decode_grid_points(encoded_arcs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded arcs into a 2 x N array of x and y coordinates, and the offsets that delimit each arc.

    Spark's array functions cannot compute a cumulative sum in linear time, so it is vectorized per batch in NumPy.
    """
    offsets = np.concatenate(
        [[0], np.cumsum(pc.list_value_length(encoded_arcs).to_numpy())]
    ).astype(np.int32)
    deltas = np.stack(
        [pc.list_element(encoded_arcs.flatten(), axis).to_numpy() for axis in (0, 1)]
    ).astype(np.int64)
    prefix_sums = np.cumsum(deltas, axis=1)
    return (
        prefix_sums
        - np.repeat((prefix_sums - deltas)[:, offsets[:-1]], np.diff(offsets), axis=1),
        offsets,
    )


def _decode_arcs(arcs: DataFrame) -> DataFrame:
    """Return each arc's transform and its grid points as arrays ``x, y``.

    There is one column per integer type. The narrowest that fits holds the points, and the others are null.
    """

    @arrow_udf("x array<bigint>, y array<bigint>")
    def decode(encoded_arcs: pa.Array) -> pa.Array:
        points, offsets = decode_grid_points(encoded_arcs)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, axis) for axis in points], ["x", "y"]
        )

    grid = col("grid")
    max_abs = greatest(
        *(
            F.abs(agg_fn(grid[axis]))
            for agg_fn in (array_min, array_max)
            for axis in "xy"
        )
    )
    narrowest_type = (
        when(max_abs < 2**15, "smallint")
        .when(max_abs < 2**31, "int")
        .otherwise("bigint")
    )
    grid_cols = [
        when(
            narrowest_type == dtype,
            grid.cast(f"struct<x: array<{dtype}>, y: array<{dtype}>>"),
        ).alias(dtype)
        for dtype in _GRID_TYPES
    ]
    transform_cols = ["scale_x", "scale_y", "translate_x", "translate_y"]
    return arcs.withColumn("grid", decode("deltas")).select(
        *ARC_KEY, *transform_cols, *grid_cols
    )


def decode_ring_segments(
    shapes: DataFrame, arcs: DataFrame, by_shape: bool = False
) -> DataFrame:
    """Return one segment per arc of each ring, as arrays ``lon`` and ``lat``; both are null if the arc is missing.

    Every arc after a ring's first drops its first point, which duplicates the previous arc's last. ``by_shape`` also
    repartitions the segments by shape. Conversion to degrees follows the last shuffle, since doubles compress poorly.
    """

    def to_degrees(axis: str) -> Column:
        points = coalesce(*(col(dtype)[axis] for dtype in _GRID_TYPES))
        in_ring_order = when(col("is_reversed"), reverse(points)).otherwise(points)
        segment = F.slice(
            in_ring_order,
            when(col("position") == 0, 1).otherwise(2),
            array_size(points),
        )
        return transform(
            segment,
            lambda point: point * col(f"scale_{axis}") + col(f"translate_{axis}"),
        )

    # Force a sort-merge join: Spark would size a broadcast from the file size, but decoded arcs are many times larger.
    segments = explode_arc_refs(shapes).join(
        _decode_arcs(arcs).hint("merge"), ARC_KEY, "left"
    )
    if by_shape:
        # Fix the partition count, or AQE would coalesce partitions by their size before the points expand to doubles.
        segments = segments.repartition(
            get_shuffle_partitions(segments.sparkSession), *SHAPE_KEY
        )
    return segments.select(
        *RING_KEY,
        "position",
        to_degrees("x").alias("lon"),
        to_degrees("y").alias("lat"),
    )


def decode_rings(shapes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return one row per ring of each decodable shape, with arrays ``lon`` and ``lat``.

    Each ring collects only arcs referenced by one row of ``shapes``, so group size is independent of table size.
    """
    return (
        decode_ring_segments(shapes, arcs, by_shape=True)
        .groupBy(RING_KEY)
        .agg(
            sort_array(collect_list(struct("position", "lon", "lat"))).alias("pieces"),
            bool_or(col("lon").isNull()).alias("has_gap"),
        )
        .withColumn(
            "is_broken", bool_or("has_gap").over(Window.partitionBy(*SHAPE_KEY))
        )
        .filter(~col("is_broken"))
        .select(
            *RING_KEY,
            flatten("pieces.lon").alias("lon"),
            flatten("pieces.lat").alias("lat"),
        )
    )


def boundary_vertices(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each municipality's ordered ring vertices in degrees, and write a report of undecodable shapes."""
    shapes = spark.read.schema(schemas.BOUNDARY_SHAPES_SCHEMA).parquet(
        f"{data_dir}/boundary_shapes.parquet"
    )
    arcs = spark.read.schema(schemas.BOUNDARY_ARCS_SCHEMA).parquet(
        f"{data_dir}/boundary_arcs.parquet"
    )

    undecodable = find_undecodable_shapes(shapes, arcs)
    with new_version(
        undecodable, f"{warehouse or new_run_dir(spark)}/reports/undecodable_shapes"
    ) as version_dir:
        undecodable.write.parquet(version_dir)

    return (
        decode_rings(shapes, arcs)
        .select(*RING_KEY, posexplode(arrays_zip("lon", "lat")).alias("seq", "point"))
        .select(*RING_KEY, "seq", "point.lon", "point.lat")
    )


def mercator_y(lat: Column) -> Column:
    """Project a latitude to Mercator y, increasing southwards as on a screen. Mercator x is longitude in radians."""
    return -log(tan(math.pi / 4 + radians(lat) / 2))


def representative_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a marker per shape: the mean projected vertex of its ring with the most vertices. This is not a centroid.

    Coordinates are pre-aggregated per segment, which avoids assembling full rings.
    """
    shapes = spark.read.schema(schemas.BOUNDARY_SHAPES_SCHEMA).parquet(
        f"{data_dir}/boundary_shapes.parquet"
    )
    arcs = spark.read.schema(schemas.BOUNDARY_ARCS_SCHEMA).parquet(
        f"{data_dir}/boundary_arcs.parquet"
    )

    n_vertices = F.sum(array_size("lon"))
    sum_x = aggregate("lon", lit(0.0), lambda acc, lon: acc + radians(lon))
    sum_y = aggregate("lat", lit(0.0), lambda acc, lat: acc + mercator_y(lat))
    return (
        decode_ring_segments(shapes, arcs)
        .groupBy(RING_KEY)
        .agg(
            n_vertices.alias("n_vertices"),
            (F.sum(sum_x) / n_vertices).alias("x"),
            (F.sum(sum_y) / n_vertices).alias("y"),
            bool_or(col("lon").isNull()).alias("has_gap"),
        )
        .groupBy(SHAPE_KEY)
        .agg(
            F.min(
                struct(
                    -col("n_vertices"), "polygon_no", "ring_no", "n_vertices", "x", "y"
                )
            ).alias("ring"),
            bool_or("has_gap").alias("is_broken"),
        )
        .filter(~col("is_broken"))
        .select(
            *SHAPE_KEY,
            "ring.polygon_no",
            "ring.ring_no",
            "ring.n_vertices",
            "ring.x",
            "ring.y",
        )
    )


def signed_ring_area(lon: Column, lat: Column) -> Column:
    """Compute the area in steradians of the smaller region a ring of great-circle edges bounds; positive if clockwise.

    Sums the triangles that the edges form with the south pole, each computed from two sides and the included angle.
    """

    def map_edges(
        values: Column, combine: Callable[[Column, Column], Column]
    ) -> Column:
        next_values = F.filter(values, lambda _, position: position > 0)
        return zip_with(
            values,
            next_values,
            lambda start, end: combine(start, coalesce(end, values[0])),
        )

    def normalize_area(total: Column) -> Column:
        area = total - SPHERE_AREA * rint(total / SPHERE_AREA)
        return when(F.abs(area) > _AREA_EPSILON, area).otherwise(0.0)

    half_side_tangents = transform(lat, lambda degrees: tan(radians(degrees + 90) / 2))
    triangle_areas = zip_with(
        map_edges(half_side_tangents, lambda start, end: start * end),
        map_edges(lon, lambda start, end: radians(end - start)),
        lambda tan_product, angle: 2
        * atan2(tan_product * sin(angle), 1 + tan_product * cos(angle)),
    )
    return aggregate(
        triangle_areas, lit(0.0), lambda acc, area: acc + area, normalize_area
    )


def repair_ring_winding(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reverse the exterior rings of inverted shapes and return each shape's spherical area before and after.

    On a sphere, an exterior ring with the wrong winding order encloses everything except the municipality. The
    vertices are written to the warehouse in their repaired order.
    """
    shapes = spark.read.schema(schemas.BOUNDARY_SHAPES_SCHEMA).parquet(
        f"{data_dir}/boundary_shapes.parquet"
    )
    arcs = spark.read.schema(schemas.BOUNDARY_ARCS_SCHEMA).parquet(
        f"{data_dir}/boundary_arcs.parquet"
    )

    def polygon_area(ring_area: Column) -> Column:
        """Return the polygon's area on the row of its first ring, and null on the other rows."""
        polygon_window = Window.partitionBy(*SHAPE_KEY, "polygon_no")
        total = F.sum(ring_area).over(polygon_window)
        is_first_ring = col("ring_no") == F.min("ring_no").over(polygon_window)
        return when(
            is_first_ring, when(total < 0, total + SPHERE_AREA).otherwise(total)
        )

    area = col("area")
    should_reverse = col("flip")
    rings = materialize(
        decode_rings(shapes, arcs)
        .withColumn("area", signed_ring_area(col("lon"), col("lat")))
        .withColumn("polygon_before", polygon_area(area))
        .withColumn(
            "repaired",
            F.sum("polygon_before").over(Window.partitionBy(*SHAPE_KEY))
            >= INVERTED_AREA_THRESHOLD,
        )
        .withColumn("flip", col("repaired") & (col("ring_no") == 0))
        .withColumn(
            "polygon_after", polygon_area(when(should_reverse, -area).otherwise(area))
        )
    )

    points = arrays_zip("lon", "lat")
    vertices = rings.select(
        *RING_KEY,
        posexplode(when(should_reverse, reverse(points)).otherwise(points)).alias(
            "seq", "point"
        ),
    ).select(*RING_KEY, "seq", "point.lon", "point.lat")
    with new_version(
        vertices, f"{warehouse or new_run_dir(spark)}/boundaries/vertices"
    ) as version_dir:
        vertices.write.parquet(version_dir)

    return rings.groupBy(SHAPE_KEY).agg(
        F.sum("polygon_before").alias("area_before"),
        bool_or("repaired").alias("repaired"),
        count_if(should_reverse).alias("rings_reversed"),
        F.sum("polygon_after").alias("area_after"),
    )


def parse_geojson_features(
    files: DataFrame, code_property: str = "codarea"
) -> DataFrame:
    """Parse each file's ``content`` into one row per feature, with its ``polygons`` and any validation ``problem``.

    A file that is not exactly one complete FeatureCollection yields a single row with a null ``feature_no``.
    """
    # Spark's parser ignores trailing content. Wrapping the document in an array with a sentinel forces a full parse.
    wrapped_json = concat(
        lit("["),
        try_validate_utf8(col("content").cast("string")),
        lit(',{"type":"end"}]'),
    )
    documents = col("documents")
    is_complete = documents["type"] == lit(["FeatureCollection", "end"])
    is_collection = is_complete & get(documents, 0)["features"].isNotNull()
    features = (
        files.withColumn(
            "documents",
            from_json(
                wrapped_json,
                f"array<{_FEATURE_COLLECTION_SCHEMA}>",
                _STRICT_JSON_OPTIONS,
            ),
        )
        .select(
            "file_id",
            coalesce(is_collection, lit(False)).alias("is_collection"),
            posexplode_outer(when(is_collection, documents[0]["features"])).alias(
                "feature_no", "text"
            ),
        )
        .filter(~col("is_collection") | col("feature_no").isNotNull())
    )

    def is_open_ring(ring: Column) -> Column:
        return F.slice(ring[0], 1, 2) != F.slice(element_at(ring, -1), 1, 2)

    def has_missing_coordinate(position: Column) -> Column:
        return (get(position, 0) + get(position, 1)).isNull()

    geom_type = col("feature.geometry.type")
    coordinates = col("feature.geometry.coordinates")
    polygons_json = when(
        geom_type == "Polygon", concat(lit("["), coordinates, lit("]"))
    ).otherwise(coordinates)
    rings = flatten("polygons")
    problem = (
        when(~col("is_collection"), "not_a_feature_collection")
        .when(col("cod_ibge").isNull(), "no_code")
        .when(
            geom_type.isNull() | ~geom_type.isin("Polygon", "MultiPolygon"),
            "unsupported_geometry",
        )
        .when(
            rings.isNull() | exists(rings, lambda ring: ring.isNull()),
            "unreadable_coordinates",
        )
        .when(exists(flatten(rings), has_missing_coordinate), "incomplete_position")
        .when(exists(rings, lambda ring: size(ring) < 4), "short_ring")
        .when(exists(rings, is_open_ring), "open_ring")
    )
    return (
        features.withColumn("feature", from_json("text", _FEATURE_SCHEMA))
        .withColumn("cod_ibge", col("feature.properties")[code_property])
        .withColumn(
            "polygons", from_json(polygons_json, "array<array<array<array<double>>>>")
        )
        .select(
            "file_id", "feature_no", "cod_ibge", "polygons", problem.alias("problem")
        )
    )


def read_boundary_geojson(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store and return the ring vertices of published GeoJSON files, and report rejected files and features."""
    files = spark.read.schema(schemas.BOUNDARY_FILES_SCHEMA).parquet(
        f"{data_dir}/boundary_files.parquet"
    )
    features = materialize(parse_geojson_features(files))
    warehouse = warehouse or new_run_dir(spark)

    rejected = features.filter(col("problem").isNotNull()).drop("polygons")
    with new_version(
        rejected, f"{warehouse}/reports/rejected_boundaries"
    ) as version_dir:
        rejected.write.parquet(version_dir)

    vertices = (
        features.filter(col("problem").isNull())
        .select("*", posexplode("polygons").alias("polygon_no", "rings"))
        .select("*", posexplode("rings").alias("ring_no", "ring"))
        .select("*", posexplode("ring").alias("seq", "position"))
        .withColumns({"lon": get("position", 0), "lat": get("position", 1)})
        .select(
            "file_id",
            "feature_no",
            "polygon_no",
            "ring_no",
            "seq",
            "cod_ibge",
            "lon",
            "lat",
        )
    )
    with new_version(
        vertices, f"{warehouse}/boundaries/published_vertices"
    ) as version_dir:
        vertices.write.parquet(version_dir)
    return read_current(spark, f"{warehouse}/boundaries/published_vertices")
