"""What the source tables' own rows tell: relations nobody declared, odd deliveries, personal data.

Every job reads each table once and reduces it to a few rows per column, so nothing
here depends on column names or comments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from strata.config import warehouse_for
from strata.operators.latest import latest_per_key
from strata.plans.living_catalog import entries_of, store_for
from strata.plans.quality import _union
from strata.sources.schemas import schema_of
from strata.sources.tables import read_table
from strata.storage.state import StateSet

DELIVERED = ("po_order", "po_order_info", "po_order_item", "po_item_detail", "ship_header", "ship_item", "ship_receipt",
             "ct_contract", "fin_invoice", "fin_payment")
SOURCES = (*DELIVERED, "sys_user")

# Personal contact data: a mobile number of eleven digits standing alone, and an e-mail address.
CONTACT_PATTERNS = {
    "mobile": r"(?<![0-9])1[3-9][0-9]{9}(?![0-9])",
    "email": r"[A-Za-z0-9._%+-]@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
}


# ---- relations ---------------------------------------------------------------------

def discover_relations(frames: dict[str, DataFrame], least_share: float = 0.9) -> DataFrame:
    """Columns whose values occur as ids of a table, with the share of distinct values that do.

    Each table counts with the latest row of every id.  All values meet all ids in one
    join, keyed by the value, so no pair of columns is compared by itself.
    """
    values, ids = [], []
    for name, df in frames.items():
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, LongType)]
        rows = latest_per_key(df.select("modify_time", *columns), ["id"], ["modify_time"])
        pair = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("v")
        values.append(rows.select(F.lit(name).alias("table_name"), pair).select("table_name", "v.*").where("value is not null"))
        ids.append(df.select(F.col("id").alias("value"), F.lit(name).alias("target")).distinct())
    distinct = _union(values).groupBy("value", "table_name", "column_name").agg(F.count("*").alias("n"))
    column = ["table_name", "column_name"]
    totals = distinct.groupBy(*column).agg(F.count("*").alias("distinct_values"), F.max("n").alias("most"))
    matched = distinct.join(_union(ids), "value").where("column_name <> 'id' or table_name <> target").groupBy(*column, "target").agg(
        F.count("*").alias("matched_values"))
    share = F.col("matched_values") / F.col("distinct_values")
    return matched.join(totals, column).where(share >= least_share).select(
        *column, "target", F.when(F.col("most") == 1, "1:1").otherwise("n:1").alias("cardinality"), "distinct_values", "matched_values",
        share.alias("matched_fraction"),
    )


def run_relation_discovery(spark: SparkSession, source_dir: str, least_share: float = 0.9) -> DataFrame:
    """Discover relations among the source tables and record them in the catalog, in both directions."""
    found = discover_relations({t: read_table(spark, source_dir, t) for t in SOURCES}, least_share)
    results = StateSet(spark, f"{warehouse_for(spark, source_dir)}/catalog/discovered")
    results.commit({"relations": found})
    found = results.read("relations", found.schema)
    ods = lambda name: F.concat(F.lit("ods_"), name)
    own, far = F.concat(ods("table_name"), F.lit("."), "column_name"), F.concat(ods("target"), F.lit(".id"))
    forth = found.select(ods("table_name").alias("table_name"), ods("target").alias("target"), F.concat(own, F.lit(" = "), far).alias("on_clause"), "cardinality")
    back = found.select(ods("target").alias("table_name"), ods("table_name").alias("target"), F.concat(far, F.lit(" = "), own).alias("on_clause"),
                        F.reverse("cardinality").alias("cardinality"))
    declared = [(f"ods_{t}", i + 1, f.name, f.dataType.simpleString(), None, True, f.name == "id") for t in SOURCES for i, f in enumerate(schema_of(t).fields)]
    columns = spark.createDataFrame(declared, "table_name string, ordinal int, name string, type string, comment string, nullable boolean, primary_key boolean")
    store = store_for(spark, source_dir)
    known = store.read(read_table(spark, source_dir, "meta_table"))
    store.record(entries_of(columns, forth.unionByName(back), columns.select("table_name").distinct(), known))
    return found


# ---- deliveries ----------------------------------------------------------------------

def delivery_metrics(name: str, df: DataFrame) -> DataFrame:
    """``table_name, metric, pt, value`` for every date from the first delivery to the last; null where there is no value."""
    rows = F.count("*").cast("double").alias("rows")
    nulls = [(F.count_if(F.col(c).isNull()) / F.count("*")).alias(f"nulls.{c}") for c in df.columns]
    per_day = df.groupBy("pt").agg(rows, *nulls)
    dates = per_day.agg(F.min("pt").alias("first"), F.max("pt").alias("last")).where("first is not null")
    full = dates.select(F.explode(F.sequence("first", "last")).alias("pt")).join(per_day, "pt", "left").fillna(0.0, ["rows"])
    names = ["rows", *[f"nulls.{c}" for c in df.columns]]
    metric = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(f"`{n}`").alias("value")) for n in names])).alias("m")
    return full.select(F.lit(name).alias("table_name"), "pt", metric).select("table_name", "m.metric", "pt", "m.value")


def delivery_anomalies(metrics: DataFrame, days: int = 7) -> DataFrame:
    """Values far outside those of the ``days`` dates before: less than half or more than twice; of nulls only more."""
    before = Window.partitionBy("table_name", "metric").orderBy("pt").rowsBetween(-days, -1)
    judged = metrics.select(
        "*", F.min("value").over(before).alias("low"), F.max("value").over(before).alias("high"), F.count("value").over(before).alias("known")
    ).where((F.col("known") == days) & F.col("value").isNotNull())
    odd = (F.col("value") > 2 * F.col("high")) | ((F.col("metric") == "rows") & (F.col("value") < F.col("low") / 2))
    return judged.where(odd).select("table_name", "pt", "metric", "value", "low", "high")


def run_extract_anomaly_watch(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Missing, unusually large or small deliveries, and columns that suddenly arrive empty."""
    return delivery_anomalies(_union([delivery_metrics(t, read_table(spark, source_dir, t)) for t in DELIVERED]), days)


# ---- personal data ------------------------------------------------------------------

def contact_columns(name: str, df: DataFrame) -> DataFrame:
    """Text columns with personal contact data, by kind, with the share of filled values that hold it."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    filled = [F.count(c).alias(f"{c}|filled") for c in texts]
    hits = [F.count_if(F.col(c).rlike(p)).alias(f"{c}|{kind}") for c in texts for kind, p in CONTACT_PATTERNS.items()]
    found = [
        F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"), F.col(f"`{c}|filled`").alias("filled_values"),
                 F.col(f"`{c}|{kind}`").alias("matching_values"))
        for c in texts for kind in CONTACT_PATTERNS
    ]
    one = df.agg(*filled, *hits).select(F.explode(F.array(*found)).alias("f")).select(F.lit(name).alias("table_name"), "f.*")
    return one.where("matching_values > 0").withColumn("matching_fraction", F.col("matching_values") / F.col("filled_values"))


def run_sensitive_column_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find columns with personal contact data, also in contract lines, and store the tags beside the catalog."""
    frames = [contact_columns(t, read_table(spark, source_dir, t)) for t in SOURCES]
    lines = read_table(spark, source_dir, "ct_contract").select(F.explode("items").alias("i")).select("i.name")
    frames.append(contact_columns("ct_contract", lines).withColumn("column_name", F.concat(F.lit("items."), "column_name")))
    tags = _union(frames)
    store = StateSet(spark, f"{warehouse_for(spark, source_dir)}/catalog/tags")
    store.commit({"contact_data": tags}, {"made": dt.datetime.now().isoformat(timespec="seconds")})
    return store.read("contact_data", tags.schema)
