"""Text forms of numbers: KPI strings parse back to the KPI values; no exponent notation."""

from __future__ import annotations

from pyspark.sql import functions as F

from inboxlens.operators.report import plain_decimal_text
from inboxlens.plans import reporting


def test_plain_decimal_text(spark):
    values = [0.0, 1e-5, 1.5e7, 123.456, 41.51291512915129, 2.5e-10, 1e21, -3.75]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", plain_decimal_text(F.col("v")).alias("t")).collect():
        assert "e" not in r["t"].lower()
        assert abs(float(r["t"]) - r["v"]) <= 1e-9 * max(1.0, abs(r["v"]))


def test_kpi_strings_parse_back(spark, sf001):
    text = reporting.kpi_strings_row(spark, sf001).collect()[0].asDict()
    report = {r["title"]: r for r in reporting.kpi_report(spark, sf001).collect()}["Active on Site"]
    pairs = {
        "open_rate": report["open_rate"],
        "click_rate": report["click_rate"],
        "unsubscribed_rate": report["unsubscribed_rate"],
        "bounce_rate": report["bounce_rate"],
        "delivery_rate": report["delivery_rate"],
        "active_on_site_rate": report["conversion_rate"],
        "revenue_per_email": report["revenue_per_email"],
        "product_purchase_rate": report["product_purchase_rate"],
        "average_order_value": report["average_order_value"],
        "subscribers": report["subscriber_counts"],
        "new_subscribers": report["new_subscribers"],
    }
    for k, v in pairs.items():
        assert abs(float(text[k]) - v) <= 1e-9 * max(1.0, abs(v)), k
    assert "." not in text["subscribers"]
