from credrisk.plans.comparison import SEARCH, draw_points, grid_points


def test_grids_and_draws():
    sizes = {f: len(grid_points(f)) for f in SEARCH}
    assert sizes == {"logistic": 20, "boosted_deep": 27, "boosted_binned": 54, "random_forest": 162}
    for family, (draws, _) in SEARCH.items():
        points = draw_points(family, seed=42)
        assert len(points) == draws
        assert len({tuple(sorted(p.items())) for p in points}) == draws
        assert points == draw_points(family, seed=42)
