"""KPIs and the two-row daily report.

From the counter row: ``total_recipients`` adds delivered, bounced, spam and
dropped (an event count plus a unique count); the rates divide first and scale
by 100 second, never clamp, and give 0.0 on a zero denominator. The report has
one row per conversion type ("Active on Site", "Viewed Product"); only
``conversion_rate`` differs between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.config import ReportConfig
from inboxlens.functions.rates import rate, ratio
from inboxlens.schemas import REPORT

KPI_COLUMNS = [
    "total_recipients",
    "open_rate",
    "click_rate",
    "unsubscribed_rate",
    "bounce_rate",
    "delivery_rate",
    "active_on_site_rate",
    "viewed_product_rate",
    "revenue_per_email",
    "product_purchase_rate",
    "average_order_value",
]

_RECIPIENTS = ["delivered", "bounced", "spam", "dropped"]
# The counters that each KPI is computed from.
KPI_COUNTERS = {
    "total_recipients": _RECIPIENTS,
    "open_rate": ["opened", "delivered"],
    "click_rate": ["clicked", "delivered"],
    "unsubscribed_rate": ["unsubscribed", *_RECIPIENTS],
    "bounce_rate": _RECIPIENTS,
    "delivery_rate": _RECIPIENTS,
    "active_on_site_rate": ["active_on_site", "delivered"],
    "viewed_product_rate": ["viewed_product", "delivered"],
    "revenue_per_email": ["attributed_revenue", "delivered"],
    "product_purchase_rate": ["attributed_buyers", "delivered_unique"],
    "average_order_value": ["total_revenue", "total_orders"],
}

REPORT_TITLES = ["Active on Site", "Viewed Product"]


def with_kpis(counters: DataFrame) -> DataFrame:
    """The counter row with the eleven KPIs added."""
    c = F.col
    recipients = (c("delivered") + c("bounced") + c("spam") + c("dropped")).alias("total_recipients")
    with_total = counters.withColumn("total_recipients", recipients)
    return with_total.withColumns(
        {
            "open_rate": rate(c("opened"), c("delivered")),
            "click_rate": rate(c("clicked"), c("delivered")),
            "unsubscribed_rate": rate(c("unsubscribed"), c("total_recipients")),
            "bounce_rate": rate(c("bounced"), c("total_recipients")),
            "delivery_rate": rate(c("delivered"), c("total_recipients")),
            "active_on_site_rate": rate(c("active_on_site"), c("delivered")),
            "viewed_product_rate": rate(c("viewed_product"), c("delivered")),
            "revenue_per_email": ratio(c("attributed_revenue"), c("delivered")),
            "product_purchase_rate": rate(c("attributed_buyers"), c("delivered_unique")),
            "average_order_value": ratio(c("total_revenue"), c("total_orders")),
        }
    )


def report_rows(kpis: DataFrame, config: ReportConfig, date: Column | None = None) -> DataFrame:
    """The two report rows per KPI row, in the declared report schema.

    ``date`` gives each row's report date label; by default it is the label of
    ``config.as_of``.
    """
    per_title = F.array(
        F.struct(F.lit(REPORT_TITLES[0]).alias("title"), F.col("active_on_site_rate").alias("conversion_rate")),
        F.struct(F.lit(REPORT_TITLES[1]).alias("title"), F.col("viewed_product_rate").alias("conversion_rate")),
    )
    exploded = kpis.withColumn("_t", F.explode(per_title))
    values = {
        "date": F.lit(config.date_label) if date is None else date,
        "title": F.col("_t.title"),
        "open_rate": F.col("open_rate"),
        "click_rate": F.col("click_rate"),
        "unsubscribed_rate": F.col("unsubscribed_rate"),
        "bounce_rate": F.col("bounce_rate"),
        "delivery_rate": F.col("delivery_rate"),
        "conversion_rate": F.col("_t.conversion_rate"),
        "revenue_per_email": F.col("revenue_per_email"),
        "product_purchase_rate": F.col("product_purchase_rate"),
        "average_order_value": F.col("average_order_value"),
        "new_subscribers": F.col("new_subscribers"),
        "subscriber_counts": F.col("subscribers"),
    }
    return exploded.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in REPORT.fields])


def kpi_strings(kpis: DataFrame) -> DataFrame:
    """Twelve headline KPIs as decimal text, for a dashboard that takes strings.

    Doubles print in plain decimal notation (no exponent) with enough digits to
    read back the same value; integers print without a fraction.
    """
    doubles = [
        "open_rate",
        "click_rate",
        "unsubscribed_rate",
        "bounce_rate",
        "delivery_rate",
        "active_on_site_rate",
        "viewed_product_rate",
        "revenue_per_email",
        "product_purchase_rate",
        "average_order_value",
    ]
    out = [plain_decimal_text(F.col(c)).alias(c) for c in doubles]
    out += [F.col("subscribers").cast("string").alias("subscribers")]
    out += [F.col("new_subscribers").cast("string").alias("new_subscribers")]
    return kpis.select(*out)


def plain_decimal_text(c):
    """A double as decimal text without exponent, exact to the shortest round-trip digits."""
    # Spark prints the shortest round-trip digits, switching to exponent notation for very
    # large or small magnitudes; a decimal cast of that text keeps every digit.
    text = c.cast("string")
    small = text.contains("E-")
    fraction = F.when(small, text.try_cast("decimal(38,37)").cast("string")).otherwise(text.try_cast("decimal(38,18)").cast("string"))
    fraction = F.regexp_replace(F.regexp_replace(fraction, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")
    whole = F.concat(text.try_cast("decimal(38,0)").cast("string"), F.lit(".0"))
    return F.when(text.rlike("[eE]"), F.coalesce(fraction, whole, text)).otherwise(text)


# Report columns shown as rates (with a percent sign) in the display form.
PERCENT_COLUMNS = [
    "open_rate",
    "click_rate",
    "unsubscribed_rate",
    "bounce_rate",
    "delivery_rate",
    "conversion_rate",
    "product_purchase_rate",
]


def display_header(name: str) -> str:
    """``average_order_value`` -> ``Average Order Value``."""
    return " ".join(w.capitalize() for w in name.split("_"))


def report_display(report: DataFrame) -> DataFrame:
    """The report as text under title-case headers; rates carry a percent sign, money and counts do not."""
    cols = []
    for f in report.schema.fields:
        c = F.col(f.name)
        if f.name in PERCENT_COLUMNS:
            text = F.concat(plain_decimal_text(c), F.lit("%"))
        elif f.dataType.typeName() == "double":
            text = plain_decimal_text(c)
        else:
            text = c.cast("string")
        cols.append(text.alias(display_header(f.name)))
    return report.select(*cols)
