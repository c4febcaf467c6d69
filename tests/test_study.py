import math

import pytest

from quarry.plans import study


@pytest.fixture(scope="module")
def curve(spark, data_root):
    return study.component_curve(spark, f"{data_root}/sf0.1").collect()


def test_component_curve_laws(curve):
    by = {(r.target, r.method, r.ncomp): r.cv_mse for r in curve}
    assert len(curve) == 54
    for t in {r.target for r in curve}:
        assert math.isclose(by[(t, "pcr", 0)], by[(t, "pls", 0)], rel_tol=1e-12)
        assert math.isclose(by[(t, "pcr", 8)], by[(t, "pls", 8)], rel_tol=1e-6)
