"""Build the maps of dominant income lines: frame transforms, map layers and contiguous regions (belts).

Each job reads income lines from the releases in ``warehouse``, falling back to raw records for periods without one.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    radians,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from townledger import schemas
from townledger.columns import MONEY_TYPE
from townledger.domain import NATIONAL_SCOPE, INCOME_LINES
from townledger.execution import (
    fan_out_join,
    materialize_lookup,
    materialize,
    new_run_dir,
)
from townledger.geometry.boundaries import (
    ARC_KEY,
    SHAPE_KEY,
    explode_arc_refs,
    decode_rings,
    mercator_y,
    decode_ring_segments,
    find_undecodable_shapes,
)
from townledger.graphs import connected_components
from townledger.income.findings import get_dominant_lines
from townledger.income.panel import load_income_panel
from townledger.storage import new_version, collect_periods, read_current

# Frame width and height, and the margin on each side, in pixels.
COUNTRY_FRAME = (900, 500)
STATE_FRAME = (700, 560)
FRAME_MARGIN = 4


def fit_frames(shapes: DataFrame, *sum_cols: str) -> DataFrame:
    """Compute the scale and offsets that center each mesh, and each state within it, in its frame.

    ``shapes`` holds the projected bounds and ``uf`` of the shapes drawn in each ``period``. An area with zero width or
    height cannot be fitted, and gets a null scale and offsets. The columns in ``sum_cols`` are summed per area.
    """
    is_country = col("area") == NATIONAL_SCOPE
    width = when(is_country, COUNTRY_FRAME[0]).otherwise(STATE_FRAME[0])
    height = when(is_country, COUNTRY_FRAME[1]).otherwise(STATE_FRAME[1])
    min_x, min_y, max_x, max_y = map(col, ("min_x", "min_y", "max_x", "max_y"))
    fit_scale = least(
        (width - 2 * FRAME_MARGIN) / (max_x - min_x),
        (height - 2 * FRAME_MARGIN) / (max_y - min_y),
    )
    return (
        shapes.withColumn(
            "area", explode(array_compact(array(lit(NATIONAL_SCOPE), "uf")))
        )
        .groupBy("period", "mesh_id", "area")
        .agg(
            count("*").alias("n_places"),
            F.min(min_x).alias("min_x"),
            F.min(min_y).alias("min_y"),
            F.max(max_x).alias("max_x"),
            F.max(max_y).alias("max_y"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .withColumn("frame_scale", when((max_x > min_x) & (max_y > min_y), fit_scale))
        .withColumn("offset_x", width / 2 - col("frame_scale") * (min_x + max_x) / 2)
        .withColumn("offset_y", height / 2 - col("frame_scale") * (min_y + max_y) / 2)
    )


def projected_extents(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the scale and offsets that fit municipalities with income into the map frame, per mesh and per state."""
    shapes = spark.read.schema(schemas.BOUNDARY_SHAPES_SCHEMA).parquet(
        f"{data_dir}/boundary_shapes.parquet"
    )
    arcs = spark.read.schema(schemas.BOUNDARY_ARCS_SCHEMA).parquet(
        f"{data_dir}/boundary_arcs.parquet"
    )
    places = get_dominant_lines(load_income_panel(spark, data_dir, warehouse)).select(
        "period", "cod_ibge", "uf"
    )

    # The projection is monotonic, so only each shape's bounding box is projected and no rings are assembled.
    bounds = (
        decode_ring_segments(shapes, arcs)
        .groupBy(SHAPE_KEY)
        .agg(
            radians(F.min(array_min("lon"))).alias("min_x"),
            mercator_y(F.max(array_max("lat"))).alias("min_y"),
            radians(F.max(array_max("lon"))).alias("max_x"),
            mercator_y(F.min(array_min("lat"))).alias("max_y"),
            bool_or(col("lon").isNull()).alias("is_broken"),
        )
        .filter(~col("is_broken"))
    )
    return fit_frames(bounds.join(materialize_lookup(places), "cod_ibge"))


def project_shapes(rings: DataFrame) -> DataFrame:
    """Project each shape once for all periods, returning its ``rings`` of arrays ``x, y``, its bounds and a marker.

    The marker is the mean vertex of the shape's ring with the most vertices.
    """
    n_vertices = size("x")
    mean_x, mean_y = (
        aggregate(axis, lit(0.0), lambda acc, value: acc + value) / n_vertices
        for axis in "xy"
    )
    marker = struct(
        -n_vertices, "polygon_no", "ring_no", mean_x.alias("x"), mean_y.alias("y")
    )
    return (
        rings.withColumns(
            {
                "x": transform("lon", lambda lon: radians(lon)),
                "y": transform("lat", mercator_y),
            }
        )
        .groupBy(SHAPE_KEY)
        .agg(
            sort_array(collect_list(struct("polygon_no", "ring_no", "x", "y"))).alias(
                "rings"
            ),
            F.sum(n_vertices).alias("n_vertices"),
            F.min(array_min("x")).alias("min_x"),
            F.min(array_min("y")).alias("min_y"),
            F.max(array_max("x")).alias("max_x"),
            F.max(array_max("y")).alias("max_y"),
            F.min(marker).alias("marker"),
        )
    )


def to_pixel(value: Column, axis: str, frame: str = "frame") -> Column:
    """Convert a projected coordinate on ``axis`` (x or y) to pixels, using the transform in the ``frame`` column."""
    return value * col(frame)["frame_scale"] + col(frame)[f"offset_{axis}"]


def shapes_to_pixels(shapes: DataFrame) -> DataFrame:
    """Convert projected shapes to pixels in their ``frame``: ``rings`` of arrays ``px, py``, and their bounds."""

    def ring_to_pixels(ring: Column) -> Column:
        px = transform(ring.x, lambda x: to_pixel(x, "x"))
        py = transform(ring.y, lambda y: to_pixel(y, "y"))
        return ring.withField("px", px).withField("py", py).dropFields("x", "y")

    bounds = {
        f"{stat}_p{axis}": to_pixel(col(f"{stat}_{axis}"), axis)
        for stat in ("min", "max")
        for axis in "xy"
    }
    return shapes.withColumns({"rings": transform("rings", ring_to_pixels), **bounds})


def dominant_line_map(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the national layer of pixel rings and dominant income lines; return each shape's size and bounds."""
    shapes = spark.read.schema(schemas.BOUNDARY_SHAPES_SCHEMA).parquet(
        f"{data_dir}/boundary_shapes.parquet"
    )
    arcs = spark.read.schema(schemas.BOUNDARY_ARCS_SCHEMA).parquet(
        f"{data_dir}/boundary_arcs.parquet"
    )
    panel = materialize(load_income_panel(spark, data_dir, warehouse))
    places = get_dominant_lines(panel).select("period", "cod_ibge", "uf", "linha")

    period_shapes = materialize(
        project_shapes(decode_rings(shapes, arcs)).drop("marker")
    ).join(materialize_lookup(places), "cod_ibge")
    frames = (
        fit_frames(period_shapes)
        .filter(col("area") == NATIONAL_SCOPE)
        .select(
            "period",
            "mesh_id",
            struct("frame_scale", "offset_x", "offset_y").alias("frame"),
        )
    )
    layer = shapes_to_pixels(
        period_shapes.join(materialize_lookup(frames), ["period", "mesh_id"])
    ).select(
        "period",
        *SHAPE_KEY,
        "linha",
        size("rings").cast("bigint").alias("n_rings"),
        "n_vertices",
        "min_px",
        "min_py",
        "max_px",
        "max_py",
        "rings",
    )

    table_path = f"{warehouse or new_run_dir(spark)}/site/map_layer"
    with new_version(layer, table_path, collect_periods(panel)) as version_dir:
        layer.write.partitionBy("period").parquet(version_dir)
    return read_current(spark, table_path).drop("rings")


def fit_state_frames(shapes: DataFrame) -> DataFrame:
    """Return the state ``frame``, ``country`` frame and municipality count per income line, by period, mesh and state.

    Shapes are pre-aggregated by state, so each mesh's partition holds only one row per state, however large the mesh.
    """
    line_keys = [line.key for line in INCOME_LINES]
    mesh_key = ["period", "mesh_id"]
    states = shapes.groupBy(*mesh_key, "uf").agg(
        F.min("min_x").alias("min_x"),
        F.min("min_y").alias("min_y"),
        F.max("max_x").alias("max_x"),
        F.max("max_y").alias("max_y"),
        *(count_if(col("linha") == line_key).alias(line_key) for line_key in line_keys),
    )
    is_country = col("area") == NATIONAL_SCOPE
    return (
        fit_frames(states.repartition(*mesh_key), *line_keys)
        .withColumn("frame", struct("frame_scale", "offset_x", "offset_y"))
        .withColumn(
            "country",
            F.max(when(is_country, col("frame"))).over(Window.partitionBy(*mesh_key)),
        )
        .filter(~is_country)
        .select(*mesh_key, col("area").alias("uf"), "frame", "country", *line_keys)
    )


def state_map_layer(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the state map layer: rings fitted to each state's frame, dominant lines, markers and legend percentages.

    Each marker also gets pixel coordinates in the national frame, to locate the state view on the national map.
    """
    shapes = spark.read.schema(schemas.BOUNDARY_SHAPES_SCHEMA).parquet(
        f"{data_dir}/boundary_shapes.parquet"
    )
    arcs = spark.read.schema(schemas.BOUNDARY_ARCS_SCHEMA).parquet(
        f"{data_dir}/boundary_arcs.parquet"
    )
    panel = materialize(load_income_panel(spark, data_dir, warehouse))
    places = get_dominant_lines(panel).select("period", "cod_ibge", "uf", "linha")

    # Periods fan out in the join with the state frames, so rings are shuffled only once if it cannot be broadcast.
    histories = places.groupBy("cod_ibge", "uf").agg(
        collect_list(struct("period", "linha")).alias("history")
    )
    projected = materialize(project_shapes(decode_rings(shapes, arcs))).join(
        materialize_lookup(histories), "cod_ibge"
    )
    state_frames = fit_state_frames(projected.select("*", inline("history")))
    period_entries = F.filter("history", lambda entry: entry["period"] == col("period"))
    period_shapes = fan_out_join(projected, state_frames, ["mesh_id", "uf"]).withColumn(
        "linha", explode(period_entries["linha"])
    )

    n_same_line = coalesce(
        *(when(col("linha") == line.key, col(line.key)) for line in INCOME_LINES)
    )
    n_places = sum(col(line.key) for line in INCOME_LINES)
    layer = shapes_to_pixels(period_shapes).select(
        "period",
        *SHAPE_KEY,
        "uf",
        "linha",
        "min_px",
        "min_py",
        "max_px",
        "max_py",
        to_pixel(col("marker.x"), "x").alias("marker_px"),
        to_pixel(col("marker.y"), "y").alias("marker_py"),
        to_pixel(col("marker.x"), "x", frame="country").alias("national_px"),
        to_pixel(col("marker.y"), "y", frame="country").alias("national_py"),
        (100 * n_same_line / n_places).alias("line_pct"),
        "rings",
    )

    table_path = f"{warehouse or new_run_dir(spark)}/site/state_map_layer"
    with new_version(layer, table_path, collect_periods(panel)) as version_dir:
        layer.write.partitionBy("period").parquet(version_dir)
    return read_current(spark, table_path).drop("rings")


def dominant_line_regions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Assign each municipality to a belt: a connected component of adjacent ones with the same dominant income line."""
    shapes = spark.read.schema(schemas.BOUNDARY_SHAPES_SCHEMA).parquet(
        f"{data_dir}/boundary_shapes.parquet"
    )
    arcs = spark.read.schema(schemas.BOUNDARY_ARCS_SCHEMA).parquet(
        f"{data_dir}/boundary_arcs.parquet"
    )
    panel = load_income_panel(spark, data_dir, warehouse)
    places = materialize(
        get_dominant_lines(panel).select("period", "cod_ibge", "linha", "massa")
    )

    # The same border recurs across meshes. Deduplicate by its set of municipalities and hash that set as a compact key.
    border_places = (
        explode_arc_refs(shapes)
        .join(
            materialize_lookup(places.select("cod_ibge").distinct()),
            "cod_ibge",
            "left_semi",
        )
        .join(find_undecodable_shapes(shapes, arcs), SHAPE_KEY, "left_anti")
        .groupBy(ARC_KEY)
        .agg(sort_array(collect_set("cod_ibge")).alias("sides"))
        .filter(size("sides") > 1)
        .select("sides")
        .distinct()
        .select(sha2(to_json("sides"), 256).alias("border"), "sides")
        .select("border", explode("sides").alias("cod_ibge"))
    )

    # Link each municipality to the lowest code with the same border and line, to connect them without all-pairs edges.
    group_cols = ["period", "linha"]
    edges = border_places.join(places, "cod_ibge").select(
        *group_cols,
        col("cod_ibge").alias("node"),
        F.min("cod_ibge")
        .over(Window.partitionBy("border", *group_cols))
        .alias("neighbour"),
    )
    components = connected_components(edges, group_cols).withColumnRenamed(
        "node", "cod_ibge"
    )

    belt_window = Window.partitionBy("period", "belt_id")
    return (
        places.join(components, [*group_cols, "cod_ibge"], "left")
        .withColumn("belt_id", coalesce("component", "cod_ibge"))
        .withColumn("belt_places", count("*").over(belt_window))
        .withColumn("belt_massa", F.sum("massa").over(belt_window).cast(MONEY_TYPE))
        .select("period", "cod_ibge", "linha", "belt_id", "belt_places", "belt_massa")
    )
