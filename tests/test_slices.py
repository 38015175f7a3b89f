"""Revenue by any slice, and the report in presentation order."""

import os

from pyspark.sql import functions as F

from martlet import jobs
from martlet.plans.revenue import net_revenue


def test_revenue_slices_add_up(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    facts = jobs._signed_facts(spark, tables)
    by_city = net_revenue(facts, ["city_id"]).agg(F.sum("facts"), F.sum("revenue"), F.sum("refund_facts")).first()
    by_month = net_revenue(facts, [F.trunc("fact_date", "month").alias("month")]).agg(
        F.sum("facts"), F.sum("revenue"), F.sum("refund_facts")
    ).first()
    total = facts.agg(F.count(F.lit(1)), F.sum("payment_amount"), F.count(F.when(F.col("payment_amount") < 0, 1))).first()
    assert tuple(by_city) == tuple(by_month) == tuple(total)
