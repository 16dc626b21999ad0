"""Tests that trip endpoints are distinguished from GPS drift without excessive row fan-out."""

from kerbflow.analytics.spot_changes import infer_trip_endpoints
from kerbflow.operators import nearest
from tests.support import make_observations, collect_sorted


def test_endpoint_inference_probes_about_one_cell_per_changed_location(
    spark, monkeypatch
):
    original_reaching_cells = nearest._reaching_cells
    probed_cell_dfs = []

    def capture_probed_cells(*args):
        probed_cell_dfs.append(original_reaching_cells(*args))
        return probed_cell_dfs[-1]

    monkeypatch.setattr(nearest, "_reaching_cells", capture_probed_cells)
    before = [(44 + n / 100, 1.0) for n in range(100)]
    after = [(lat, 1.001 if n % 2 else 1.0001) for n, (lat, _) in enumerate(before)]
    rows = [(None, 0, location) for location in before] + [
        (None, 300, location) for location in after
    ]
    assert collect_sorted(
        infer_trip_endpoints(make_observations(spark, *rows)), "role", "lat", "lon"
    ) == [
        *(("end", *location) for location in after[1::2]),
        *(("start", *location) for location in before[1::2]),
    ]
    assert sum(cells_df.count() for cells_df in probed_cell_dfs) < 1.5 * len(rows)
