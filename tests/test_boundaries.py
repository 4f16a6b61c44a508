"""Tests for reading, decoding, measuring and simplifying boundaries."""

import json
import math
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.building import make_arc, make_df, shape, make_raw_df, write_tables
from tests.comparing import assert_rows_equal
from townledger.geometry import boundaries, mesh
from townledger.storage import read_current

SQUARE = [make_arc(0, (0, 0), (2, 0), (2, 2)), make_arc(1, (0, 0), (0, 2), (2, 2))]


def write_boundary_tables(folder, shapes, arcs=SQUARE) -> str:
    return write_tables(folder, {"boundary_shapes": shapes, "boundary_arcs": arcs})


def decode_deltas(deltas) -> list[tuple[int, int]]:
    return list(zip(*map(accumulate, zip(*deltas))))


def get_shuffle_schemas(df) -> list[str]:
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return [
        node.schema().catalogString() for node in nodes if node.nodeName() == "Exchange"
    ]


def douglas_peucker(points: list[complex], first: int, last: int) -> list[int]:
    def distance_to_segment(index: int) -> float:
        point = points[index] - points[first]
        segment = points[last] - points[first]
        projection = min(max((point / segment).real, 0), 1) if segment else 0
        return round(abs(point - projection * segment), 12)

    farthest = max(range(first + 1, last), key=distance_to_segment, default=first)
    if distance_to_segment(farthest) <= 0.04:
        return [first, last]
    return (
        douglas_peucker(points, first, farthest)
        + douglas_peucker(points, farthest, last)[1:]
    )


def test_arcs_are_concatenated_into_ring(spark, tmp_path):
    vertices_df = boundaries.boundary_vertices(
        spark, write_boundary_tables(tmp_path, [shape("a", " [ [0, -2] ] ")])
    )
    corners = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]
    assert_rows_equal(
        vertices_df.select("seq", "lon", "lat"),
        [(seq, *corner) for seq, corner in enumerate(corners)],
    )


def test_coordinates_are_exact_around_int16_and_int32_limits(spark):
    ends = [
        limit + offset
        for limit in (2**15, -(2**15), 2**31, -(2**31))
        for offset in (-1, 0, 1)
    ]
    lines = [[(0, 0), (end // 2, 1), (end, 2)] for end in ends] + [
        [(0, 0), (1, end // 2), (2, end)] for end in ends
    ]
    arcs_df = make_raw_df(
        spark,
        "boundary_arcs",
        [make_arc(arc_no, *line, scale=0.1) for arc_no, line in enumerate(lines)],
    )
    shapes_df = make_raw_df(
        spark,
        "boundary_shapes",
        [shape("a", str([[arc_no] for arc_no in range(len(lines))]))],
    )
    rings = boundaries.decode_rings(shapes_df, arcs_df).orderBy("ring_no").collect()
    for ring, line in zip(rings, lines, strict=True):
        assert list(zip(ring.lon, ring.lat)) == [(x * 0.1, y * 0.1) for x, y in line]


def test_decode_rings_handles_null_keys_and_empty_or_duplicate_arcs(spark):
    arcs_df = make_raw_df(
        spark, "boundary_arcs", [make_arc(2), *SQUARE, SQUARE[1]]
    ).coalesce(1)
    shapes = [
        shape(None, "[[0]]"),
        shape("empty", "[[2]]"),
        shape("twice", "[[1]]"),
        shape("lost", "[[0]]", mesh=None),
    ]
    rings_df = boundaries.decode_rings(
        make_raw_df(spark, "boundary_shapes", shapes), arcs_df
    )
    assert dict(rings_df.select("cod_ibge", "lon").collect()) == {
        None: [0, 2, 2],
        "empty": [],
        "twice": [0, 0, 2] * 2,
    }


def test_decode_rings_does_not_shuffle_decoded_coordinate_arrays(spark):
    shapes_df = make_raw_df(spark, "boundary_shapes", [shape("a", "[[0,-2]]")])
    arcs_df = make_raw_df(spark, "boundary_arcs", SQUARE)
    shuffle_schemas = get_shuffle_schemas(boundaries.decode_rings(shapes_df, arcs_df))
    assert len(shuffle_schemas) == 3
    assert not any("array<double>" in schema for schema in shuffle_schemas)


def test_undecodable_shapes_are_dropped_entirely_and_reported(
    spark, warehouse, tmp_path
):
    malformed_arcs = [
        None,
        "",
        "[[0",
        "[[0]] x",
        "[0]",
        "[[[0]]]",
        "[[0.5]]",
        "[[null]]",
        '[["0"]]',
        "[[00]]",
    ]
    shapes = [shape(f"bad {text}", text) for text in malformed_arcs]
    shapes += [
        shape("gap", "[[0,-2],[7]]"),
        shape("elsewhere", "[[0]]", mesh=2),
        shape("line", "[0]", "LineString"),
    ]
    folder = write_boundary_tables(tmp_path, shapes)
    assert boundaries.boundary_vertices(spark, folder, warehouse).isEmpty()
    assert boundaries.representative_points(spark, folder).isEmpty()
    assert_rows_equal(
        read_current(spark, f"{warehouse}/reports/undecodable_shapes").drop("mesh_id"),
        [(f"bad {text}", "unreadable_arcs") for text in malformed_arcs]
        + [
            ("gap", "missing_arc"),
            ("elsewhere", "missing_arc"),
            ("line", "unsupported_type"),
        ],
    )


@pytest.mark.parametrize(
    ("lon", "lat", "area"),
    [
        ([0, 90, 0, 0], [0, 0, -90, 0], math.pi / 2),
        ([0, 0, 90], [0, -90, 0], -math.pi / 2),
        ([179.5, 179.5, -179.5, -179.5], [-0.5, 0.5, 0.5, -0.5], math.radians(1) ** 2),
        (
            list(range(180, -180, -1)),
            [60] * 360,
            2 * math.pi * (1 - math.sin(math.radians(60))),
        ),
        ([1, 2.3, 3.1, 2.3, 1], [5, 7.7, 4, 7.7, 5], 0),
    ],
    ids=[
        "octant",
        "unclosed and anticlockwise",
        "across the date line",
        "around a pole",
        "there and back",
    ],
)
def test_signed_ring_area_on_unit_sphere(spark, lon, lat, area):
    ring_df = make_df(spark, "lon array<double>, lat array<double>", [(lon, lat)])
    [(actual_area,)] = ring_df.select(
        boundaries.signed_ring_area(col("lon"), col("lat"))
    ).collect()
    assert actual_area == pytest.approx(area, rel=1e-4, abs=0)


def test_winding_repair_reverses_only_outer_ring_of_inverted_shape(
    spark, warehouse, tmp_path
):
    hole_arc = make_arc(2, (1, 1), (2, 1), (2, 2), (1, 1), scale=0.5)
    folder = write_boundary_tables(
        tmp_path,
        [shape("wrong", "[[0,-2],[2]]"), shape("right", "[[1,-1],[2]]")],
        [*SQUARE, hole_arc],
    )
    valid_row, inverted_row = (
        boundaries.repair_ring_winding(spark, folder, warehouse)
        .orderBy("cod_ibge")
        .collect()
    )
    assert (valid_row.repaired, inverted_row.repaired, inverted_row.rings_reversed) == (
        False,
        True,
        1,
    )
    assert inverted_row.area_after == pytest.approx(valid_row.area_before)
    assert (
        read_current(spark, f"{warehouse}/boundaries/vertices")
        .drop("cod_ibge")
        .distinct()
        .count()
        == 5 + 4
    )


def test_representative_point_is_mean_of_ring_with_most_vertices_including_closing_vertex(
    spark, tmp_path
):
    arcs = [
        make_arc(0, (0, 0), (4, 45), (8, 0), (0, 0)),
        make_arc(1, (10, 0), (20, 30), (30, 0), (20, -30), (10, 0)),
    ]
    shapes = [
        shape("hole wins", "[[0],[1]]"),
        shape("tie", "[[[0]],[[-1]]]", "MultiPolygon"),
    ]
    assert_rows_equal(
        boundaries.representative_points(
            spark, write_boundary_tables(tmp_path, shapes, arcs)
        ).drop("mesh_id"),
        [
            ("hole wins", 0, 1, 5, math.radians(18), 0.0),
            ("tie", 0, 0, 4, math.radians(3), -math.asinh(1) / 4),
        ],
    )


def test_simplify_arcs_handles_ties_endpoints_and_closed_lines(spark):
    arcs = [
        make_arc(0, (0, 0), (10, 5), (20, 5), (30, 0), scale=0.01),
        make_arc(1, (0, 0), (10, 3), (20, 0), scale=0.01),
        make_arc(2, (0, 0), (30, 0), (10, 0), scale=0.01),
        make_arc(3, (5, 5), (5, 15), (5, 5), scale=0.01),
        make_arc(4, (5, 5), (5, 5)),
    ]
    simplified_df = mesh.simplify_arcs(
        make_raw_df(spark, "boundary_arcs", arcs).coalesce(1)
    )
    assert_rows_equal(
        simplified_df.select("arc_no", "kept"),
        enumerate([[0, 1, 3], [0, 2], [0, 1, 2], [0, 1, 2], [0, 1]]),
    )


def test_simplified_sample_arcs_match_recursive_douglas_peucker(
    spark, data_dir, tmp_path
):
    expected, expected_deltas = [], []
    for row in pq.read_table(f"{data_dir}/boundary_arcs.parquet").to_pylist():
        points = decode_deltas(row["deltas"])
        kept_indices = douglas_peucker(
            [complex(x * row["scale_x"], y * row["scale_y"]) for x, y in points],
            0,
            len(points) - 1,
        )
        expected.append(
            (
                row["mesh_id"],
                row["arc_no"],
                len(points),
                len(kept_indices),
                kept_indices,
            )
        )
        expected_deltas.append(
            (
                row["mesh_id"],
                row["arc_no"],
                make_arc(0, *(points[i] for i in kept_indices))["deltas"],
            )
        )
    assert_rows_equal(
        mesh.simplify_boundary_arcs(spark, data_dir, str(tmp_path)), expected
    )
    stored_df = read_current(spark, f"{tmp_path}/boundaries/simplified_arcs")
    assert_rows_equal(stored_df.select(*boundaries.ARC_KEY, "deltas"), expected_deltas)


def test_sample_geojson_matches_stdlib_json_parser(spark, samples):
    expected = []
    for file in pq.read_table(samples / "sf0.1" / "boundary_files.parquet").to_pylist():
        try:
            features = json.loads(file["content"])["features"]
        except ValueError:
            continue
        for feature_no, feature in enumerate(features):
            code, geometry = (feature.get("properties") or {}).get(
                "codarea"
            ), feature.get("geometry") or {}
            if code is None or geometry.get("type") not in ("Polygon", "MultiPolygon"):
                continue
            polygons = (
                [geometry["coordinates"]]
                if geometry["type"] == "Polygon"
                else geometry["coordinates"]
            )
            if all(
                len(ring) >= 4 and ring[0][:2] == ring[-1][:2]
                for polygon in polygons
                for ring in polygon
            ):
                expected += [
                    (
                        file["file_id"],
                        feature_no,
                        polygon_no,
                        ring_no,
                        seq,
                        code,
                        *position[:2],
                    )
                    for polygon_no, polygon in enumerate(polygons)
                    for ring_no, ring in enumerate(polygon)
                    for seq, position in enumerate(ring)
                ]
    vertices_table = boundaries.read_boundary_geojson(
        spark, str(samples / "sf0.1")
    ).toArrow()
    assert sorted(zip(*vertices_table.to_pydict().values())) == sorted(expected)


def test_invalid_files_and_features_are_reported_with_rejection_reason(
    spark, warehouse, tmp_path
):
    def make_feature(coordinates, geometry_type="Polygon", **properties):
        return {
            "geometry": {"coordinates": coordinates, "type": geometry_type},
            "properties": {"codarea": "7", **properties},
        }

    # Deliberately corrupted for the test.
    triangle = [[0, 0, 5], [0, 1.5], [1, 0], [0.0, 0.0, 9]]
    features = [
        make_feature([triangle], codarea=None),
        make_feature([1, 2], "Point"),
        make_feature([[triangle], [triangle[1:]]], "MultiPolygon"),
        make_feature([[*triangle, [2, 2]]]),
        make_feature("none"),
        make_feature([triangle], note={"nested": [1]}),
        None,
        make_feature([[[0, 0], None, [1, 0], [0, 0]]]),
        make_feature([[[0, 0], [1], [1, 0], [0, 0]]]),
        make_feature([[[0, 0], [1, None], [1, 0], [0, 0]]]),
    ]
    geojson = json.dumps(
        {"features": features, "type": "FeatureCollection"}, indent=1
    ).encode()
    malformed = [
        b"",
        b"<html>",
        geojson[:-1],
        geojson + b"x",
        geojson + b"," + geojson,
        geojson.replace(b"7", b"\xff"),
    ]
    malformed += [
        geojson.replace(b"FeatureCollection", b"Feature"),
        b'{"type":"FeatureCollection"}',
        b"[" + geojson + b"]",
    ]
    contents = [geojson, b'{"type":"FeatureCollection","features":[]}', *malformed]
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]

    vertices_df = boundaries.read_boundary_geojson(
        spark, write_tables(tmp_path, {"boundary_files": files}), warehouse
    )
    assert_rows_equal(
        vertices_df,
        [
            (0, 5, 0, 0, seq, "7", float(x), float(y))
            for seq, (x, y, *_) in enumerate(triangle)
        ],
    )
    reasons = [
        "no_code",
        "unsupported_geometry",
        "short_ring",
        "open_ring",
        "unreadable_coordinates",
        None,
        "no_code",
    ]
    reasons += ["incomplete_position"] * 3
    assert_rows_equal(
        read_current(spark, f"{warehouse}/reports/rejected_boundaries").drop(
            "cod_ibge"
        ),
        [(0, feature_no, reason) for feature_no, reason in enumerate(reasons) if reason]
        + [
            (file_id, None, "not_a_feature_collection")
            for file_id in range(2, len(contents))
        ],
    )
