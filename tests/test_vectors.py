import numpy as np
import pytest

from quarry.plans import vectors
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_means(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(vectors.vector_column_means(spark, root), vectors.VECTOR_COLUMN_MEANS_SQL, root, rel=1e-5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_row_reductions(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    out = vectors.vector_row_reductions(spark, root)
    assert_same(out.drop("sorted"), vectors.VECTOR_ROW_REDUCTIONS_SQL, root, rel=1e-5)
    pdf = spark.read.parquet(f"{root}/embeddings.parquet").toPandas().set_index("vec_id")
    for r in out.collect():
        arr = pdf.loc[r.vec_id, "embedding"]
        if arr is None or len(arr) == 0:
            continue
        want = sorted(float(x) for x in arr)
        assert r.sorted == want
        assert abs(r.median - float(np.median(np.array(want)))) < 1e-9


def test_small_vectors(spark):
    df = spark.createDataFrame([(1, [3.0, 1.0, 2.0, 10.0]), (2, []), (3, [5.0])],
                               "vec_id long, embedding array<float>")
    from quarry.operators.arrays import row_reductions, position_means
    got = {r.vec_id: r for r in row_reductions(df, "vec_id", "embedding").collect()}
    assert got[1].median == 2.5 and got[1].sorted == [1.0, 2.0, 3.0, 10.0] and got[1].total == 16.0
    assert got[2].n_elements is None and got[2].sorted == []
    assert got[3].median == 5.0
    pos = {r.position: (r.n, r.total) for r in position_means(df, "embedding").collect()}
    assert pos[0] == (2, 8.0) and pos[3] == (1, 10.0) and pos[-1] == (5, 21.0)
