"""Test that a mesh decodes back to its source rings and stores each shared border once."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rint, transform

from tests.building import make_df
from tests.comparing import assert_rows_equal
from townledger.execution import materialize
from townledger.geometry.boundaries import (
    RING_KEY,
    decode_rings,
    representative_points,
    find_undecodable_shapes,
)
from townledger.geometry.mesh import (
    build_boundary_mesh,
    build_mesh,
    convert_geojson,
    mesh_fidelity,
    read_topojson,
    write_topojson,
)
from townledger.storage import read_current

WEST_RING = [[0, 0], [0, 10], [5, 10], [6, 5], [5, 0], [0, 0]]
EAST_RING = [[10, 0], [5, 0], [6, 5], [6, 5], [5, 10], [10, 10], [10, 0]]
HOLE_RING = [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]
ENCLAVE_RING = [[3, 3], [3, 1], [1, 1], [1, 3], [3, 3]]
PLACE_POLYGONS = {
    "west": [[WEST_RING, HOLE_RING]],
    "east": [[EAST_RING], [ENCLAVE_RING]],
    "speck": [[[[8, 8], [8, 8]]]],
}


def normalize_ring(points) -> list[tuple]:
    """Drop consecutive duplicates and the closing point, and return the lexicographically smallest rotation."""
    points = [(round(x, 9), round(y, 9)) for x, y in points]
    vertices = [
        point
        for point, next_point in zip(points, points[1:] + points[:1])
        if point != next_point
    ] or points[:1]
    return min(
        vertices[start:] + vertices[:start]
        for start, point in enumerate(vertices)
        if point == min(vertices)
    )


def collect_normalized_rings(rings) -> dict[tuple, list]:
    return {
        tuple(row[:4]): normalize_ring(zip(row.lon, row.lat))
        for row in rings.select(*RING_KEY, "lon", "lat").collect()
    }


@pytest.fixture(scope="module")
def rings(spark):
    rows = [
        (1, code, polygon_no, ring_no, *zip(*ring))
        for code, polygons in PLACE_POLYGONS.items()
        for polygon_no, polygon in enumerate(polygons)
        for ring_no, ring in enumerate(polygon)
    ]
    return make_df(
        spark,
        "mesh_id bigint, cod_ibge string, polygon_no int, ring_no int, lon array<double>, lat array<double>",
        rows,
    )


@pytest.fixture(scope="module")
def mesh(rings):
    return build_mesh(rings, steps=11, tolerance=0)


def test_rings_round_trip_and_shared_borders_are_deduplicated(rings, mesh):
    assert collect_normalized_rings(
        decode_rings(mesh.shapes, mesh.arcs)
    ) == collect_normalized_rings(rings)
    assert sorted(row.arc_no for row in mesh.arcs.collect()) == list(range(5))


def test_small_rings_do_not_collapse_at_high_tolerance(rings):
    coarse_mesh = build_mesh(rings, steps=11, tolerance=100)
    decoded = collect_normalized_rings(
        decode_rings(coarse_mesh.shapes, coarse_mesh.arcs).where(
            col("cod_ibge") != "speck"
        )
    )
    assert len(decoded) == 4
    assert all(len(ring) >= 3 for ring in decoded.values())


def test_topojson_round_trip(spark, mesh, tmp_path):
    write_topojson(mesh, str(tmp_path / "out"))
    [part_file] = (tmp_path / "out" / "mesh_id=1").glob("part-*")
    assert json.loads(part_file.read_text())["transform"] == {
        "scale": [1, 1],
        "translate": [0, 0],
    }
    arcs, shapes = read_topojson(spark, str(tmp_path / "out"))
    assert_rows_equal(arcs, mesh.arcs.select(arcs.columns).collect())
    assert_rows_equal(shapes, mesh.shapes.collect())


def test_geojson_to_topojson_conversion_preserves_rings(spark, rings, tmp_path):
    geometries = {
        code: {"type": "MultiPolygon", "coordinates": polygons}
        for code, polygons in PLACE_POLYGONS.items()
    }
    geometries |= {
        "west": {"type": "Polygon", "coordinates": [WEST_RING, HOLE_RING]},
        "pin": {"type": "Point", "coordinates": [1, 2]},
    }
    features = [
        {"properties": {"code": code}, "geometry": geometry}
        for code, geometry in geometries.items()
    ]
    (tmp_path / "places.json").write_text(
        json.dumps({"type": "FeatureCollection", "features": features})
    )
    rejected = convert_geojson(
        spark, str(tmp_path / "places.json"), str(tmp_path / "out"), "code"
    )
    assert_rows_equal(
        rejected.select("cod_ibge", "problem"),
        [("speck", "short_ring"), ("pin", "unsupported_geometry")],
    )
    arcs, shapes = read_topojson(spark, str(tmp_path / "out"))
    rounded_coords = {
        axis: transform(axis, lambda degrees: F.round(degrees))
        for axis in ("lon", "lat")
    }
    decoded = decode_rings(shapes, arcs).withColumns(
        {"mesh_id": lit(1), **rounded_coords}
    )
    assert collect_normalized_rings(decoded) == collect_normalized_rings(
        rings.where(col("cod_ibge") != "speck")
    )


def test_sample_rings_round_trip_after_quantization(spark, samples):
    def snap_to_grid(coords_col: str, axis: str):
        scale = col(f"scale_{axis}")
        offset = col(f"translate_{axis}")
        return transform(
            coords_col,
            lambda degrees: rint((degrees - offset) / scale) * scale + offset,
        )

    source_arcs = spark.read.parquet(f"{samples}/sf0.001/boundary_arcs.parquet")
    source_rings = materialize(
        decode_rings(
            spark.read.parquet(f"{samples}/sf0.001/boundary_shapes.parquet"),
            source_arcs,
        )
    )
    arcs, shapes = build_mesh(source_rings, tolerance=-1)
    snapped_rings = source_rings.join(
        arcs.where(col("arc_no") == 0), "mesh_id"
    ).withColumns({"lon": snap_to_grid("lon", "x"), "lat": snap_to_grid("lat", "y")})
    assert collect_normalized_rings(
        decode_rings(shapes, arcs)
    ) == collect_normalized_rings(snapped_rings)
    assert arcs.count() <= source_arcs.count()


def test_published_sample_mesh_is_complete(spark, data_dir, warehouse):
    arcs = build_boundary_mesh(spark, data_dir, warehouse)
    shapes = read_current(spark, f"{warehouse}/boundaries/mesh_shapes", format="json")
    [published_dir] = Path(warehouse).glob("boundaries/topojson/*/meshes")
    published_mesh = read_topojson(spark, str(published_dir))
    assert_rows_equal(published_mesh.shapes, shapes.collect())
    assert_rows_equal(
        published_mesh.arcs, arcs.select(published_mesh.arcs.columns).collect()
    )
    assert find_undecodable_shapes(shapes, arcs).isEmpty()
    assert shapes.count() == representative_points(spark, data_dir).count()
    assert all(
        max_arc_no + 1 == n_arcs
        for _, max_arc_no, n_arcs in arcs.groupBy("mesh_id")
        .agg(F.max("arc_no"), count("*"))
        .collect()
    )


def test_sample_mesh_simplification_reduces_vertices_and_preserves_areas(
    spark, data_dir
):
    fidelity = mesh_fidelity(spark, data_dir).toPandas()
    assert fidelity.rings_collapsed.sum() == 0
    assert fidelity.vertices_after.sum() < 0.6 * fidelity.vertices_before.sum()
    assert fidelity.area_ratio.between(0.8, 1.2).all()
