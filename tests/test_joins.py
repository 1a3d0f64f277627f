import contextlib
import io

from aurum.operators.joins import fits_in, sized_broadcast


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_broadcast_only_below_the_checked_size(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    assert fits_in(small, 100) and not fits_in(small, 60)  # rows such as {"k":1}
    left = spark.range(5).withColumnRenamed("id", "k")
    assert "strategy=broadcast" in plan_text(left.join(sized_broadcast(small, 100), "k"))
    assert "strategy=broadcast" not in plan_text(left.join(sized_broadcast(big, 100), "k"))
