"""Large tables are encoded with codegen expressions and produce the same vectors as small tables."""

from callfirst.learning.encoding import Encoder
from callfirst.operators.columns import FeatureList
from callfirst.plans.frames import create_local_dataframe
from callfirst.plans.sizing import TASK_BYTES_SETTING
from callfirst.sources.tables import write_table
from tests.support import settings


def test_large_table_encodes_to_same_vectors_without_higher_order_functions(
    spark, tmp_path
):
    amounts = [None, float("nan"), float("inf"), float("-inf"), 0.1, -1e300, 0.0]
    rows = [
        (n, ["old", None, "new"][n % 3], amount, 2**24 + n, n > 3)
        for n, amount in enumerate(amounts)
    ]
    schema = "id int, kind string, amount double, views long, flag boolean"
    leads = write_table(
        create_local_dataframe(spark, rows, schema), f"{tmp_path}/leads"
    )
    encoder = Encoder(
        FeatureList(("kind", "amount", "views", "flag"), ("kind",)),
        {"kind": ["missing", None, "old"]},
    )
    expected = dict(encoder.encode(leads, ["id"]).collect())
    with settings(spark, {TASK_BYTES_SETTING: 10}):
        encoded = encoder.encode(leads, ["id"])
    assert dict(encoded.collect()) == expected
    assert (
        "lambdafunction" not in encoded._jdf.queryExecution().executedPlan().toString()
    )
